"""Hand-computed cases for the business rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideway.config import Settings
from tideway.functions.classify import with_utm_labels
from tideway.plans.attribution import with_prospect_ltv
from tideway.plans.finance import finance_metrics
from tideway.plans.spend import mask_spend
from tideway.plans.users import with_signup_ltv

UTC = dt.timezone.utc
LEDGER_SCHEMA = (
    "brand string, carrier string, carrier_display_name string, payment_method string, "
    "transaction_financial_date date, transaction_reporting_state string, product_type string, price_cents bigint, "
    "cost_cents bigint, order_line_item_category string, tracking_id string, order_id string"
)


def _ledger(spark, rows):
    d = dt.date(2024, 5, 1)
    full = [("B", "C", "CD", "card", d, *r) for r in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


KPI_LINES = [
    ("enqueued", "V5::Label", 10000, 6000, None, "t1", "o1"),
    ("enqueued", "V5::Label", 5000, 3000, None, "t2", "o2"),
    ("cancelled", "V5::Label", -5000, -3000, None, "t2", "o2"),
    ("enqueued", "V5::Insurance", 1000, 0, None, "t1", "o1"),
    ("enqueued", "V5::Discount", -500, 0, "coupon", "t1", "o1"),
    (None, "V5::Fee", 200, 0, None, "t1", "o1"),
]


def test_finance_kpis_of_one_group(spark):
    r = finance_metrics(_ledger(spark, KPI_LINES)).collect()[0].asDict()
    expected = dict(shipments=1, total_revenue=107.0, item_revenue=100.0, insurance_revenue=10.0, total_discount=-5.0,
                    cogs=60.0, gross_profit=47.0, asv=107.0, assessorials=2.0, orders=2, order_amount=105.0, aov=52.5)
    for k, v in expected.items():
        assert r[k] == pytest.approx(v), k


def test_order_amount_without_cancellations(spark):
    fixed = finance_metrics(_ledger(spark, KPI_LINES[:1])).collect()[0]
    assert (fixed["order_amount"], fixed["aov"]) == (100.0, 100.0)
    legacy = finance_metrics(_ledger(spark, KPI_LINES[:1]), legacy=True).collect()[0]
    assert (legacy["order_amount"], legacy["aov"]) == (0.0, 0.0)


def test_shipments_may_be_negative(spark):
    rows = [("cancelled", "V5::Label", -100, 0, None, "t9", "o9")]
    assert finance_metrics(_ledger(spark, rows)).collect()[0]["shipments"] == -1


# Lines of one user on days -1, 0, 7, 60 and 75 after the anchor (cents 50, 100, 200, 400, 800).
LTV_DAYS = [(-1, 50), (0, 100), (7, 200), (60, 400), (75, 800)]


def _lines(spark, anchor: dt.date):
    rows = [
        ("u1", "B", anchor + dt.timedelta(days=d), c,
         dt.datetime.combine(anchor + dt.timedelta(days=d), dt.time(12), UTC),
         dt.datetime.combine(anchor + dt.timedelta(days=d), dt.time(12), UTC))
        for d, c in LTV_DAYS
    ]
    return spark.createDataFrame(
        rows, "user_id string, brand string, shipment_created_at date, price_cents bigint, "
              "shipment_created_at_timestamp timestamp, transaction_timestamp_financial timestamp",
    )


def test_prospect_ltv_windows_include_both_ends(spark):
    anchor = dt.date(2024, 5, 1)
    visitors = spark.createDataFrame(
        [("u1", "B", dt.datetime(2024, 5, 1, 9, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC))],
        "user_id string, brand string, attribution_at timestamp, user_created_at timestamp",
    )
    r = with_prospect_ltv(visitors, _lines(spark, anchor)).collect()[0]
    assert (r["ltv_day7"], r["ltv_day60"], r["ltv_day90"], r["ltv_full"]) == (3.0, 7.0, 15.0, 15.0)
    legacy = with_prospect_ltv(visitors, _lines(spark, anchor), legacy=True).collect()[0]
    assert legacy["ltv_day90"] == 7.0
    assert r["first_shipment_at"].date() == dt.date(2024, 4, 30)


def test_prospect_ltv_is_masked_until_the_window_elapses(spark):
    visitors = spark.createDataFrame(
        [("u1", "B", dt.datetime(2024, 5, 1, tzinfo=UTC), dt.datetime(2024, 5, 1, tzinfo=UTC)),
         (None, "B", dt.datetime(2024, 5, 1, tzinfo=UTC), None)],
        "user_id string, brand string, attribution_at timestamp, user_created_at timestamp",
    )
    settings = Settings(as_of=dt.datetime(2024, 5, 20, tzinfo=UTC))
    rows = {r["user_id"]: r for r in with_prospect_ltv(visitors, _lines(spark, dt.date(2024, 5, 1)), settings).collect()}
    assert rows["u1"]["ltv_day7"] == 3.0 and rows["u1"]["ltv_day14"] == 3.0
    assert rows["u1"]["ltv_day30"] is None and rows["u1"]["ltv_full"] == 15.0
    assert rows[None]["ltv_day90"] == 0.0


def test_signup_ltv_excludes_the_upper_day(spark):
    created = dt.datetime(2024, 5, 1, 8, tzinfo=UTC)
    profile = spark.createDataFrame([("u1", "B", created)], "user_id string, brand string, user_created_at timestamp")
    r = with_signup_ltv(profile, _lines(spark, dt.date(2024, 5, 1))).collect()[0]
    assert (r["day7_ltv"], r["day60_ltv"], r["day90_ltv"], r["full_ltv"]) == (1.0, 3.0, 15.0, 15.0)


def test_spend_maturity_mask(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 30), 1.0), (dt.date(2024, 5, 1), 2.0)], "spend_date date, spend double")
    rows = {r["spend_date"]: r for r in mask_spend(df, dt.date(2024, 5, 8)).collect()}
    assert rows[dt.date(2024, 4, 30)]["spend_day7"] == 1.0
    assert rows[dt.date(2024, 5, 1)]["spend_day7"] is None


@pytest.mark.parametrize(
    "medium,source,campaign,channel,src,transactional",
    [
        (None, "google", None, "Organic", "Google", False),
        ("cpc", None, None, "Organic", "Organic", False),
        ("ＣＰＣ", "x", None, "Paid Search", "x", False),
        ("𝐜𝓅ᶜ", "x", None, "Paid Search", "x", False),
        ("youtube", "google", None, "Paid Search", "Google", False),
        ("organic", "bing", None, "Organic", "Bing", False),
        ("referrral", "x", None, "Referral", "x", False),
        ("social", "plumbing", None, "Paid Social", "Bing", False),
        ("display", "<NA>", None, "Display", "Organic", False),
        ("email", "SendGrid", "x", "Email", "SendGrid", True),
        ("email", "myemail", "x", "Email", "Sailthru", False),
        ("email", "news", "haul_welcome", "Email", "news", True),
        ("Email", "news", "haul_welcome", "Email", "news", False),
        ("x", "Y", None, "Other", "Y", False),
        ("performancemax", "z", None, "Performance Max", "z", False),
    ],
)
def test_utm_rules(spark, medium, source, campaign, channel, src, transactional):
    df = spark.createDataFrame([(medium, source, campaign)], "m string, s string, c string")
    r = with_utm_labels(df, "m", "s", "c").collect()[0]
    assert (r["channel"], r["source"], r["is_transaction_email"]) == (channel, src, transactional)
    assert r["is_paid_digital"] == (r["paid_digital"] is not None)


def test_backfill_against_this_run_or_a_given_list(spark):
    from tideway.plans.attribution import backfill_missing_users

    # made-up accounts for the test
    users = spark.createDataFrame(
        [("a1", "a1@x", "haulquokka", dt.datetime(2024, 5, 1, tzinfo=UTC), False, False),
         ("a2", "a2@x", "legacy", dt.datetime(2024, 6, 1, tzinfo=UTC), None, None),
         ("a3", "a3@x", "playlynx", dt.datetime(2024, 1, 1, tzinfo=UTC), False, False)],
        "_id string, email string, registration_domain string, created_at timestamp, "
        "segment_user_profile_is_admin boolean, segment_user_profile_is_pro boolean",
    )
    identity = spark.createDataFrame([("d1", "Haul Quokka", "a1")], "anonymous_id string, brand string, user_id string")
    rows = {r["user_id"]: r for r in backfill_missing_users(users, identity).collect()}
    assert set(rows) == {"a2"}
    assert rows["a2"]["brand"] is None and rows["a2"]["channel"] == "Organic"
    previous = spark.createDataFrame([("a2",)], "user_id string")
    assert {r["user_id"] for r in backfill_missing_users(users, identity, known=previous).collect()} == {"a1"}


def test_offline_sheet_rejects_unparsable_rows(spark, scratch):
    import os

    from tideway.plans.spend import offline_spend, read_offline_sheet

    # a made-up hand-entered sheet with two bad rows
    path = os.path.join(scratch, "offline.csv")
    with open(path, "w") as f:
        f.write("spend_date,brand,spend\n2024-05-01,Haul Quokka,120.50\n2024-13-01,Haul Quokka,10\n"
                "2024-05-02,Ski Pelican,abc\n2024-05-03,Ski Pelican,0\n2024-05-04,Tote Heron, 7.25 \n")
    rows = offline_spend(read_offline_sheet(spark, path)).orderBy("spend_date").collect()
    assert [(r["spend_date"], r["brand"], float(r["spend"])) for r in rows] == [
        (dt.date(2024, 5, 1), "Haul Quokka", 120.5), (dt.date(2024, 5, 4), "Tote Heron", 7.25)]
    assert all(r["channel"] == "Offline" and r["campaign"] is None for r in rows)


def _club_rows(spark):
    # made-up clubs and ledger lines for the test
    clubs = spark.createDataFrame(
        [("c1", "Club 1", "b", "Brand", "acct", "TX", False, "Pro A", "u1", None, "course"),
         ("c2", "Club 2", "b", "Brand", "acct", "TX", False, "Pro A", "u1", None, "course"),
         ("c3", "Club 3", "b", "Brand", "acct", "TX", False, "Pro B", "u2", None, "course")],
        "club_id string, name string, reporting_brand_id string, reporting_brand_name string, "
        "reporting_account_type string, ship_to_address_state string, no_pro boolean, pro_name string, "
        "user_id string, micro_site_id string, facility_type string",
    )
    lines = spark.createDataFrame(
        [("t1", "u1", "c1", "x", 100), ("t2", "u1", "y", "z", 200), ("t3", "u2", None, None, 300),
         ("t4", None, None, None, 400), ("t5", "u1", None, None, 500)],
        "internal_transaction_id string, user_id string, origination_facility_id string, "
        "destination_facility_id string, price_cents bigint",
    )
    return lines, clubs


def test_club_rule_fixed_and_legacy(spark):
    from tideway.plans.partners import resolve_clubs

    lines, clubs = _club_rows(spark)
    fixed = sorted((r["internal_transaction_id"], r["club_id"]) for r in resolve_clubs(lines, clubs).collect())
    assert fixed == [("t1", "c1"), ("t2", "c2"), ("t3", "c3"), ("t4", None), ("t5", "c2")]
    legacy = sorted((r["internal_transaction_id"], r["club_id"]) for r in resolve_clubs(lines, clubs, legacy=True).collect())
    # t1 is emitted for its facility club and again for the greatest club; t4 (no user) and t5 (no facilities) vanish
    assert legacy == [("t1", "c1"), ("t1", "c2"), ("t2", "c2"), ("t3", "c3")]


def test_travel_referral_cleanup(spark):
    from tideway.plans.partners import clean_referrals

    # made-up referral texts and what each must become: network, company, agent, any text, label, real referral
    cases = [
        (("Atlas", "Acme", "Kim"), ("Atlas", "Acme", "Kim", True, "Travel Network: Atlas", 1)),
        (("None", "Acme", ""), (None, "Acme", None, True, "Travel Company: Acme", 1)),
        (("none", "", "Kim"), ("none", None, "Kim", True, "Agent Name: Kim", 1)),
        (("None", "", ""), (None, None, None, True, "None", 0)),
        (("Repeat Customer", "", ""), ("Repeat Customer", None, None, True, "Travel Network: Repeat Customer", 0)),
        (("", " n/a ", None), (None, " n/a ", None, True, "Travel Company:  n/a ", 0)),
        ((None, None, None), (None, None, None, None, "None", 0)),
    ]
    frame = spark.createDataFrame(
        [(str(i), *texts) for i, (texts, _) in enumerate(cases)],
        "order_id string, travel_network string, travel_company string, agent_name string",
    )
    got = {int(r["order_id"]): tuple(r)[1:] for r in clean_referrals(frame).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(cases)}


def test_display_source_buckets_and_overrides(spark):
    from tideway.functions.classify import display_source

    df = spark.createDataFrame(
        [("Google", "x_PMax_y"), ("Bing", "a_brand_b"), ("Bing", "10 - Brand - Old"), ("Google", None),
         ("Facebook", "f"), ("Offline", None), ("Email", "e")], "source string, campaign string")
    plain = [r[0] for r in df.select(display_source(F.col("source"), F.col("campaign"))).collect()]
    assert plain == ["Google - Pmax", "Bing - Brand", "Bing - Non-Brand", "Other Sources", "Facebook", "Offline",
                     "Other Sources"]
    named = {("Bing", "10 - Brand - Old"): "Bing - Brand"}
    fixed = [r[0] for r in df.select(display_source(F.col("source"), F.col("campaign"), overrides=named)).collect()]
    assert fixed[2] == "Bing - Brand"
    adgroup = [r[0] for r in df.select(display_source(F.col("source"), F.col("campaign"), adgroup_level=True)).collect()]
    assert adgroup[4:] == [None, None, None]
