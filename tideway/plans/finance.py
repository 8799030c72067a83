"""Finance KPIs from the clean ledger, and ledger checks.

All money is summed in integer cents and divided by 100 only at the end, so
results do not depend on summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.config import DISCOUNT_CATEGORIES
from tideway.functions.text import NA
from tideway.sources.tables import read_source

METRIC_KEYS = ("brand", "carrier", "carrier_display_name", "payment_method")

# The three date bases the finance report is published on, in report order.
DATE_BASES = (
    "transaction_financial_date",
    "shipment_estimated_delivery_date",
    "shipment_actual_delivery_date",
)

METRIC_COLUMNS = (
    "brand", "carrier", "carrier_display_name", "payment_method", "report_date_type", "report_date",
    "shipments", "total_revenue", "item_revenue", "insurance_revenue", "total_discount", "cogs",
    "gross_profit", "asv", "assessorials", "orders", "order_amount", "aov",
)


def _line_cents() -> dict[str, Column]:
    """What each ledger line adds to each sum of cents."""
    state = F.col("transaction_reporting_state")
    booked = state.isin("enqueued", "cancelled")
    ptype = F.col("product_type")
    price = F.col("price_cents")
    label_booked = (ptype == "V5::Label") & booked

    def cents_if(cond: Column, value: Column = price) -> Column:
        return F.when(cond, value).otherwise(F.lit(0))

    return {
        "_total": price,
        "_item": cents_if(label_booked),
        "_insurance": cents_if(ptype == "V5::Insurance"),
        "_discount": cents_if(
            (ptype == "V5::Discount") & F.col("order_line_item_category").isin(*DISCOUNT_CATEGORIES) & booked
        ),
        "_cogs": cents_if(label_booked, F.coalesce(F.col("cost_cents"), F.lit(0))),
        "_fee": cents_if(ptype == "V5::Fee"),
        "_net": cents_if(booked),
        "_sold": F.when(state == "enqueued", price),
        "_returned": F.when(state == "cancelled", price),
    }


def _kpi_columns(legacy: bool) -> list[Column]:
    shipments = (F.col("_enq_tracking") - F.col("_canc_tracking")).cast("bigint")
    net = F.col("_net")
    orders = F.when(net > 0, F.col("_orders")).otherwise(F.lit(0)).cast("bigint")
    # The earlier rule had no value for a missing kind, so a group with sales but no cancellations reported 0.
    amount_net = F.col("_sold") + F.col("_returned") if legacy else net
    order_amount = F.when(amount_net > 0, amount_net / 100).otherwise(F.lit(0.0))
    return [
        shipments.alias("shipments"),
        (F.col("_total") / 100).alias("total_revenue"),
        (F.col("_item") / 100).alias("item_revenue"),
        (F.col("_insurance") / 100).alias("insurance_revenue"),
        (F.col("_discount") / 100).alias("total_discount"),
        (F.col("_cogs") / 100).alias("cogs"),
        ((F.col("_total") - F.col("_cogs")) / 100).alias("gross_profit"),
        F.when(shipments == 0, F.lit(0.0)).otherwise(F.col("_total") / shipments / 100).alias("asv"),
        (F.col("_fee") / 100).alias("assessorials"),
        orders.alias("orders"),
        order_amount.alias("order_amount"),
        F.when(orders == 0, F.lit(None).cast("double")).otherwise(order_amount / orders).alias("aov"),
    ]


def finance_metrics(ledger: DataFrame, date_col: str = "transaction_financial_date", legacy: bool = False) -> DataFrame:
    """Finance KPIs per brand, carrier, payment method and one date basis.

    `date_col` names the clean-ledger date the rows are reported on; lines
    with a NULL date form their own group. `legacy=True` reproduces the old
    order-amount rule (0 for groups that had no cancellations).
    """
    return finance_metrics_by_bases(ledger, (date_col,), legacy)


def finance_metrics_by_bases(ledger: DataFrame, bases: tuple[str, ...] = DATE_BASES, legacy: bool = False) -> DataFrame:
    """The KPIs on several date bases, stacked, from a single scan of the ledger.

    Lines are summed per order and tracking id first. Only those sums are
    fanned out once per basis (as `report_date_type`, `report_date`), and one
    aggregation computes every basis.
    """
    state = F.col("transaction_reporting_state")
    cents = _line_cents()
    parcels = ledger.groupBy(*METRIC_KEYS, *bases, "order_id", "tracking_id").agg(
        F.bool_or(state == "enqueued").alias("_enqueued"),
        F.bool_or(state == "cancelled").alias("_cancelled"),
        *[F.sum(value).alias(name) for name, value in cents.items()],
    )
    basis = F.explode(
        F.array(*[F.struct(F.lit(b).alias("report_date_type"), F.col(b).alias("report_date")) for b in bases])
    ).alias("_basis")
    dated = parcels.select(*METRIC_KEYS, basis, "order_id", "tracking_id", "_enqueued", "_cancelled", *cents)
    keys = [*METRIC_KEYS, "report_date_type", "report_date"]
    return dated.select("*", "_basis.*").groupBy(*keys).agg(
        # as filters, both counts of tracking ids share one copy of the rows
        F.expr("count(DISTINCT tracking_id) FILTER (WHERE _enqueued)").alias("_enq_tracking"),
        F.expr("count(DISTINCT tracking_id) FILTER (WHERE _cancelled)").alias("_canc_tracking"),
        F.count_distinct(F.when(F.col("_enqueued") | F.col("_cancelled"), F.col("order_id"))).alias("_orders"),
        *[F.sum(name).alias(name) for name in cents],
    ).select(*keys, *_kpi_columns(legacy))


def flag_first_transaction(ledger: DataFrame) -> DataFrame:
    """Add `first_transaction_date` and `is_first_transaction` to every line.

    The first date is the least financial date of the line's (user, brand);
    NULL users group together, as do NULL brands. Computed as a pre-aggregated
    lookup joined back with null-safe keys, so a heavy user (or the NULL user)
    is combined map-side instead of being sorted in a single window task.
    """
    firsts = ledger.groupBy("user_id", "brand").agg(
        F.min("transaction_financial_date").alias("first_transaction_date")
    ).withColumnsRenamed({"user_id": "_fu", "brand": "_fb"})
    joined = ledger.join(
        firsts,
        ledger["user_id"].eqNullSafe(firsts["_fu"]) & ledger["brand"].eqNullSafe(firsts["_fb"]),
        "left",
    ).drop("_fu", "_fb")
    return joined.withColumn(
        "is_first_transaction",
        F.coalesce(F.col("transaction_financial_date") == F.col("first_transaction_date"), F.lit(False)),
    )


def ledger_findings(raw: DataFrame) -> DataFrame:
    """Offending transactions of the raw ledger, one row per (transaction, reason).

    One aggregation per transaction counts the failing raw rows of every
    check; the counts are then unstacked into (reason, rows_count) rows.
    """
    price = F.col("order_line_item_price_cents")
    ptype = F.col("v5_product_type")
    discount = ptype == "V5::Discount"
    checks = {
        "missing_user": F.col("user_id").isNull() | (F.col("user_id") == NA),
        "unknown_state": ~F.coalesce(F.col("state").isin("enqueued", "cancelled"), F.lit(False)),
        "price_mismatch": F.col("price_cents").isNull() | price.isNull() | (F.col("price_cents") != price),
        "wrong_sign": F.coalesce(
            (discount & (price > 0)) | ((F.col("state") == "enqueued") & ~discount & (price < 0)), F.lit(False)
        ),
        "missing_cost": F.coalesce((ptype == "V5::Label") & F.col("cost_cents").isNull(), F.lit(False)),
    }
    per_tx = raw.groupBy("internal_transaction_id").agg(
        F.count(F.lit(1)).alias("duplicate_line"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()],
    )
    reasons = ["duplicate_line", *checks]
    stacked = per_tx.select(
        "internal_transaction_id",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows_count")) for r in reasons])).alias("_r"),
    ).select("internal_transaction_id", "_r.reason", "_r.rows_count")
    return stacked.where(
        F.when(F.col("reason") == "duplicate_line", F.col("rows_count") > 1).otherwise(F.col("rows_count") > 0)
    ).select("internal_transaction_id", "reason", F.col("rows_count").cast("bigint"))


def order_value_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of positive net order value per brand and month.

    Orders are summed exactly; the percentiles use Spark's mergeable quantile
    sketch (`percentile_approx`), whose rank error is at most 1/accuracy of
    the group size and whose answers are always actual order values.
    """
    booked = ledger.where(F.col("transaction_reporting_state").isin("enqueued", "cancelled"))
    orders = booked.groupBy("brand", "order_id").agg(
        F.sum("price_cents").alias("_cents"), F.min("transaction_financial_date").alias("_first")
    ).where(F.col("_cents") > 0)
    value = F.col("_cents") / 100
    return orders.groupBy("brand", F.trunc("_first", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "brand", "month", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# ---- jobs over a landing folder -------------------------------------------------------------


def _clean_ledger(spark, sf_dir: str) -> DataFrame:
    from tideway.plans.ledger import ledger_normalize

    return ledger_normalize(spark, sf_dir)


def finance_metrics_financial(spark, sf_dir: str) -> DataFrame:
    """Finance KPIs per brand, carrier, payment method and financial date."""
    return finance_metrics(_clean_ledger(spark, sf_dir), "transaction_financial_date")


def finance_metrics_estimated_delivery(spark, sf_dir: str) -> DataFrame:
    """Finance KPIs by estimated delivery date alone, to plan for coming deliveries."""
    return finance_metrics(_clean_ledger(spark, sf_dir), "shipment_estimated_delivery_date")


def finance_report(spark, sf_dir: str) -> DataFrame:
    """Finance KPIs on the financial, estimated-delivery and actual-delivery dates, stacked."""
    return finance_metrics_by_bases(_clean_ledger(spark, sf_dir))


def first_transaction_flag(spark, sf_dir: str) -> DataFrame:
    """Every clean ledger line with its user's first financial date for the brand."""
    return flag_first_transaction(_clean_ledger(spark, sf_dir)).select(
        "internal_transaction_id", "user_id", "brand", "transaction_financial_date",
        "first_transaction_date", "is_first_transaction",
    )


def ledger_validation(spark, sf_dir: str) -> DataFrame:
    """Raw ledger transactions failing a data check, by reason."""
    return ledger_findings(read_source(spark, sf_dir, "ledger_lines"))


def approx_order_value_quantiles(spark, sf_dir: str) -> DataFrame:
    """Approximate order-value percentiles per brand and month."""
    return order_value_quantiles(_clean_ledger(spark, sf_dir))


def late_refunds(ledger: DataFrame, close_date: dt.date, open_days: int = 60) -> DataFrame:
    """Refunds still to be expected for recent sales, per brand and sale day, at the books' closing date.

    Orders older than `open_days` show which share of what was sold comes back
    later than so many days after the sale; a recent day's sales are multiplied
    by the share that is still to come at its age. Those refunds are summed per
    brand and delay before they are spread over the ages they matter for.
    """
    price = F.col("order_line_item_price_cents")
    lines = ledger.where(
        F.col("state").isin("enqueued", "cancelled") & (F.col("transaction_date_financial") <= F.lit(close_date))
    ).select("internal_transaction_id", F.nullif("brand", F.lit(NA)).alias("brand"), "order_id",
             F.col("transaction_date_financial").alias("day"), (F.col("state") == "enqueued").alias("sale"), price.alias("cents")).distinct()
    days = lines.groupBy("brand", "order_id", "day").agg(
        F.min(F.when(F.col("sale"), F.col("day"))).alias("sold_on"),
        F.sum(F.when(F.col("sale"), F.col("cents")).otherwise(0)).alias("sold"),
        F.sum(F.when(~F.col("sale"), -F.col("cents")).otherwise(0)).alias("refunded"),
    )
    dated = days.withColumn("sale_date", F.min("sold_on").over(Window.partitionBy("brand", "order_id"))).where("sale_date is not null")
    age = F.datediff(F.lit(close_date), "sale_date")
    recent = dated.where(age < open_days).groupBy("brand", "sale_date").agg(F.sum("sold").alias("sold"), F.sum("refunded").alias("refunded"))
    delays = dated.where(age >= open_days).groupBy("brand", F.greatest(F.datediff("day", "sale_date"), F.lit(0)).alias("delay")).agg(
        F.sum("sold").alias("sold"), F.sum("refunded").alias("refunded"))
    totals = delays.groupBy(F.col("brand").alias("closed_brand")).agg(F.sum("sold").alias("closed_sold"))
    ages = F.explode(F.sequence(F.lit(0), F.least(F.col("delay") - 1, F.lit(open_days - 1))))
    late = delays.where("delay > 0").select("brand", "refunded", ages.alias("late_age")).groupBy(
        F.col("brand").alias("late_brand"), "late_age").agg(F.sum("refunded").alias("late"))
    share = F.when(F.col("closed_sold") > 0, F.coalesce("late", F.lit(0)) / F.col("closed_sold"))
    return recent.join(totals, F.col("brand").eqNullSafe(F.col("closed_brand")), "left").join(
        late, F.col("brand").eqNullSafe(F.col("late_brand")) & (age == F.col("late_age")), "left"
    ).select("brand", "sale_date", (F.col("sold") / 100).alias("sold"), (F.col("refunded") / 100).alias("refunded"),
             (F.col("sold") / 100 * share).alias("expected_refunds"))


def refund_reserve(spark, sf_dir: str, close_date: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Refunds still to come for the sales of the last weeks."""
    return late_refunds(read_source(spark, sf_dir, "ledger_lines"), close_date)
