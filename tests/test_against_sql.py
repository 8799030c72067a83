"""Every job that has a plain-SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tests.conftest import duck_over
from tests.helpers import same_rows
from tideway import sql_statement
from tideway.plans import attribution, campaigns, events, finance, journeys, parcels, partners, shipments, spend, travelers, users
from tideway.streaming import events as stream_events
from tideway.streaming import finance as stream_finance
from tideway.streaming import spend as stream_spend

JOBS = {
    "finance_metrics_financial": finance.finance_metrics_financial,
    "finance_report": finance.finance_report,
    "first_transaction_flag": finance.first_transaction_flag,
    "ledger_validation": finance.ledger_validation,
    "event_dedup_latest": events.event_dedup_latest,
    "page_url_parts": events.page_url_parts,
    "utm_channel_classify": events.utm_channel_classify,
    "web_events_unify": events.web_events_unify,
    "event_quarantine": events.event_quarantine,
    "recent_loads_refresh": events.recent_loads_refresh,
    "visitor_milestones": attribution.visitor_milestones,
    "visitor_identity": attribution.visitor_identity,
    "first_touch": attribution.first_touch,
    "missing_user_backfill": attribution.missing_user_backfill,
    "device_merge": attribution.device_merge,
    "prospect_ltv": attribution.prospect_ltv,
    "prospect_attribution": attribution.prospect_attribution,
    "prospect_attribution_term": attribution.prospect_attribution_term,
    "stage_audit": attribution.stage_audit,
    "campaign_directory": spend.campaign_directory_job,
    "google_campaign_spend": spend.google_campaign_spend,
    "platform_spend": spend.platform_spend_job,
    "offline_spend": spend.offline_spend_job,
    "ad_spend_daily": spend.ad_spend_daily,
    "spend_maturity_mask": spend.spend_maturity_mask,
    "adgroup_daily_spend": spend.adgroup_daily_spend,
    "campaign_funnel": campaigns.campaign_funnel,
    "term_funnel": campaigns.term_funnel,
    "campaign_report": campaigns.campaign_report_job,
    "display_source": campaigns.display_source_job,
    "adgroup_report": campaigns.adgroup_report_job,
    "campaign_roas": campaigns.campaign_roas,
    "channel_cac_monthly": campaigns.channel_cac_monthly,
    "channel_mix_monthly": campaigns.channel_mix_monthly,
    "brand_daily_kpis": campaigns.brand_daily_kpis,
    "revenue_reconciliation": campaigns.revenue_reconciliation,
    "channel_value_monthly": campaigns.channel_value_monthly,
    "partner_revenue_monthly": partners.partner_revenue_monthly,
    "multi_club_users": partners.multi_club_users_job,
    "club_resolution": partners.club_resolution,
    "partner_label": partners.partner_label_job,
    "partner_ledger": partners.partner_ledger_job,
    "purchaser_value": travelers.purchaser_value,
    "first_paid_order": travelers.first_paid_order,
    "traveler_value": travelers.traveler_value,
    "traveler_value_by_partner": travelers.traveler_value_by_partner,
    "user_profiles": users.user_profiles,
    "signup_ltv": users.signup_ltv,
    "user_value": users.user_value,
    "segment_ltv_state": users.segment_ltv_state,
    "segment_ltv_club": users.segment_ltv_club,
    "segment_ltv_hear_about_us": users.segment_ltv_hear_about_us,
    "segment_ltv_country": users.segment_ltv_country,
    "segment_ltv_device": users.segment_ltv_device,
    "cohort_ltv_monthly": users.cohort_ltv_monthly,
    "location_counts": shipments.location_counts_job,
    "user_home_city": shipments.user_home_city,
    "user_home_state": shipments.user_home_state,
    "user_home_zip": shipments.user_home_zip,
    "shipment_facts": shipments.shipment_facts,
    "delivery_delay_by_carrier": shipments.delivery_delay_by_carrier,
    "campaign_step_costs": campaigns.campaign_step_costs,
    "campaign_revenue_outlook": campaigns.campaign_revenue_outlook,
    "partner_statements": partners.partner_statements,
    "refund_reserve": finance.refund_reserve,
    "adgroup_efficiency": campaigns.adgroup_efficiency,
    "shipment_exceptions": parcels.shipment_exceptions,
    "lane_padding_advice": parcels.lane_padding_advice,
    "carrier_refund_claims": parcels.carrier_refund_claims,
    "order_billing_reconciliation": parcels.order_billing_reconciliation,
    "web_sessions": journeys.web_sessions,
    "stream_web_events": stream_events.stream_web_events,
    "stream_visitor_milestones": stream_events.stream_visitor_milestones,
    "stream_finance_daily": stream_finance.stream_finance_daily,
    "stream_spend_pacing": stream_spend.stream_spend_pacing,
}


@pytest.fixture(scope="module")
def duck(spark, small):
    con = duck_over(small)
    con.register("referrals", partners.referral_cleanup(spark, small).toArrow())
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, small, duck, name):
    got = JOBS[name](spark, small)
    expected = duck.execute(sql_statement(name)).fetchall()
    rows = got.collect()
    assert len(rows) == len(expected)
    assert same_rows(rows, expected)
