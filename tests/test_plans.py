"""Physical plans stay on the JVM, avoid all-pairs joins and push pruning into the scans."""

from __future__ import annotations

import pytest

from tideway.plans import attribution, campaigns, events, finance, partners, shipments, spend, travelers, users

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    finance.finance_report, events.web_events_unify, attribution.prospect_attribution, campaigns.campaign_report_job,
    spend.adgroup_daily_spend, partners.partner_ledger_job, travelers.traveler_value_by_partner, users.user_value,
    shipments.user_home_city, campaigns.revenue_reconciliation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_all_pairs(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in FORBIDDEN:
        assert bad not in plan


def test_finance_scan_reads_only_needed_columns(spark, small):
    plan = _plan(finance.finance_metrics_financial(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan
    assert "shipment_created_at_timestamp" not in scan[0]
    assert "traveler_email" not in scan[0]


def test_recent_loads_filter_reaches_the_scan(spark, small):
    plan = _plan(events.recent_loads_refresh(spark, small))
    assert "PushedFilters" in plan and "loaded_at" in plan


def _copies_for_distinct_counts(df) -> int:
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Expand":
        node = node.children().head()
    return node.projections().size()


def test_distinct_counts_of_one_column_share_a_copy_of_the_rows(spark, small):
    # one copy for each column that is counted, and one for the other sums
    assert _copies_for_distinct_counts(attribution.milestones(events.web_events_unify(spark, small))) == 3
    assert _copies_for_distinct_counts(finance.finance_report(spark, small)) == 3


def test_stage_audit_counts_stored_stages(spark, tiny):
    plan = attribution.stage_audit(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 7  # each count reads one stored stage
