"""Purchaser and traveler lifetime value.

Travelers are people named on shipments, linked to a person id by their
(e-mail, name) pair; the business values each person from their first
order with positive net value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.config import DEFAULT, Settings
from tideway.operators.horizons import window_sums
from tideway.sources.tables import read_source

YEARS = {f"ltv_year{n}": (n, "years") for n in range(1, 6)}


def years_before(t: dt.datetime, n: int) -> dt.datetime:
    """`t` minus N calendar years (29 February falls back to the 28th)."""
    try:
        return t.replace(year=t.year - n)
    except ValueError:
        return t.replace(year=t.year - n, day=28)


def purchaser_summary(ledger: DataFrame) -> DataFrame:
    """Per non-pro (brand, user): first purchase date, shipments, revenue and LTV at 30 days and 1-3 years."""
    rows = ledger.where(F.col("user_is_pro").eqNullSafe(False))
    keyed = rows.where(F.col("brand").isNotNull() & F.col("user_id").isNotNull())
    summary = keyed.groupBy("brand", "user_id").agg(
        F.min("transaction_financial_date").alias("first_purchase_date"),
        F.count_distinct("shipment_id").alias("total_shipments"),
        (F.sum("price_cents") / 100).alias("total_revenue"),
    )
    lines = keyed.select("brand", "user_id", F.col("shipment_created_date").alias("_day"), "price_cents")
    horizons = {"ltv_day30": (30, "days"), "ltv_year1": (1, "years"), "ltv_year2": (2, "years"),
                "ltv_year3": (3, "years")}
    sums = window_sums(summary, lines, ["brand", "user_id"], "first_purchase_date", "_day", "price_cents", horizons)
    out = summary.join(sums, ["brand", "user_id", "first_purchase_date"], "left")
    return out.select("brand", "user_id", "first_purchase_date", "total_shipments", "total_revenue",
                      *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in horizons])


def person_lines(ledger: DataFrame, links: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Non-admin ledger lines since the traveler cut-off, linked to persons by exact (e-mail, name).

    A pair linked to two persons, or listed twice, multiplies its lines.
    """
    rows = ledger.where(
        (F.col("transaction_financial_date") >= F.lit(settings.travelers_since)) & F.col("user_is_admin").eqNullSafe(False)
    )
    return rows.join(links, ["traveler_email", "traveler_name"])


def first_paid_orders(lines: DataFrame, label: str | None = None) -> DataFrame:
    """Each person's first order with positive net value per brand.

    Orders are summed per (brand, person, order); the earliest kept order
    (ties to the least order id) is chosen by a `min` over a struct, which
    Spark combines map-side. `label` names a per-line text column whose least
    non-NULL value per order is carried as `label`.
    """
    extra = [F.min(label).alias("label")] if label else []
    orders = lines.groupBy("brand", "dlink_pid", "order_id").agg(
        F.min("micro_site_id").alias("micro_site_id"),
        F.min("user_is_pro").alias("user_is_pro"),
        F.min("shipment_created_at").alias("first_order_at"),
        F.sum("price_cents").alias("_cents"),
        *extra,
    ).where(F.col("_cents") > 0)
    payload = ["order_id", "micro_site_id", "user_is_pro", "_cents"] + (["label"] if label else [])
    first = orders.groupBy("brand", "dlink_pid").agg(
        F.min(F.struct("first_order_at", *payload)).alias("_f")
    )
    return first.select(
        "brand", "dlink_pid", "_f.order_id", "_f.micro_site_id", "_f.user_is_pro", "_f.first_order_at",
        (F.col("_f._cents") / 100).alias("total_revenue"),
        *([F.col("_f.label").alias("label")] if label else []),
    )


def traveler_ltv(anchors: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue within 1 to 5 calendar years of each person's first paid order, and in total."""
    a = anchors.withColumn("_anchor", F.to_date("first_order_at"))
    day_lines = lines.select("brand", "dlink_pid", F.to_date("shipment_created_at").alias("_day"), "price_cents")
    sums = window_sums(a, day_lines, ["brand", "dlink_pid"], "_anchor", "_day", "price_cents", YEARS, total="ltv_total")
    out = a.join(sums, ["brand", "dlink_pid", "_anchor"], "left").drop("_anchor")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in [*YEARS, "ltv_total"]})


def traveler_values(ledger: DataFrame, links: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (brand, person): PRO or DTC, first paid order time and LTV at 1 to 5 years."""
    lines = person_lines(ledger, links, settings)
    anchors = first_paid_orders(lines)
    pro = F.col("micro_site_id").isNotNull() | F.col("user_is_pro").eqNullSafe(True)
    out = traveler_ltv(anchors, lines).withColumn("user_type", F.when(pro, F.lit("PRO")).otherwise(F.lit("DTC")))
    return out.select("brand", "dlink_pid", "user_type", "first_order_at", *YEARS, "ltv_total")


def traveler_values_by_partner(partner_rows: DataFrame, links: DataFrame, settings: Settings = DEFAULT,
                               materialize=None) -> DataFrame:
    """Per (brand, person): partner source of the first paid order and masked LTV at 1 to 5 years.

    The person-linked lines feed both the first-order choice and the LTV
    sums; `materialize` (such as writing a staging table) computes them once.
    """
    lines = person_lines(partner_rows, links, settings)
    if materialize is not None:
        lines = materialize(lines.select("brand", "dlink_pid", "order_id", "micro_site_id", "user_is_pro",
                                         "shipment_created_at", "price_cents", "b2b_revenue_attribution"))
    anchors = first_paid_orders(lines, label="b2b_revenue_attribution")
    out = traveler_ltv(anchors, lines)
    as_of = settings.as_of.replace(tzinfo=None)
    masks = {
        f"ltv_year{n}": F.when(F.col("first_order_at") < F.lit(years_before(as_of, n)), F.col(f"ltv_year{n}"))
        for n in range(1, 6)
    }
    out = out.withColumns(masks).withColumn("source", F.coalesce(F.col("label"), F.lit("DTC")))
    return out.select("brand", "source", "first_order_at", *YEARS, "ltv_total")


# ---- jobs over a landing folder -------------------------------------------------------------


def _ledger(spark, sf_dir):
    from tideway.plans.ledger import ledger_normalize

    return ledger_normalize(spark, sf_dir)


def purchaser_value(spark, sf_dir: str) -> DataFrame:
    """Purchaser value per non-pro user and brand."""
    return purchaser_summary(_ledger(spark, sf_dir))


def first_paid_order(spark, sf_dir: str) -> DataFrame:
    """Each person's first paid order per brand."""
    lines = person_lines(_ledger(spark, sf_dir), read_source(spark, sf_dir, "person_links"))
    return first_paid_orders(lines)


def traveler_value(spark, sf_dir: str) -> DataFrame:
    """Traveler LTV, PRO or DTC."""
    return traveler_values(_ledger(spark, sf_dir), read_source(spark, sf_dir, "person_links"))


def traveler_value_by_partner(spark, sf_dir: str) -> DataFrame:
    """Traveler LTV by partner source, masked until each horizon has elapsed."""
    from tideway.plans.partners import _partner_rows
    from tideway.sources.sinks import stage_table

    return traveler_values_by_partner(_partner_rows(spark, sf_dir), read_source(spark, sf_dir, "person_links"),
                                      materialize=stage_table)
