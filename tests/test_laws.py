"""Laws the published tables must obey whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import same_rows
from tideway.plans import attribution, finance, partners
from tideway.plans.ledger import ledger_normalize, normalize_ledger
from tideway.sources.tables import read_source


def test_revenue_is_the_same_on_every_date_basis(spark, small):
    totals = finance.finance_report(spark, small).groupBy("report_date_type").agg(
        F.sum(F.round(F.col("total_revenue") * 100).cast("bigint")).alias("cents")).collect()
    assert len(totals) == 3
    assert len({r["cents"] for r in totals}) == 1


def test_one_prospect_row_per_brand_and_user(spark, small):
    rows = attribution.prospect_attribution(spark, small).where(F.col("user_id").isNotNull())
    assert rows.count() == rows.select("brand", "user_id").distinct().count()


def test_club_resolution_keeps_revenue(spark, small):
    lines = ledger_normalize(spark, small).distinct()
    resolved = partners.resolve_clubs(ledger_normalize(spark, small), read_source(spark, small, "clubs"))
    assert resolved.count() == lines.count()
    assert resolved.agg(F.sum("price_cents")).first()[0] == lines.agg(F.sum("price_cents")).first()[0]


def test_results_ignore_input_order_and_partitioning(spark, small):
    raw = read_source(spark, small, "ledger_lines")
    shuffled = raw.repartition(7, F.rand(seed=11)).orderBy(F.rand(seed=5))
    a = finance.finance_metrics(normalize_ledger(raw)).collect()
    b = finance.finance_metrics(normalize_ledger(shuffled)).collect()
    assert same_rows(a, b)
