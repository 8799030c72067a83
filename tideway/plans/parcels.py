"""Parcel operations: trouble lists, padding advice, carrier claims and billing gaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.config import DEFAULT
from tideway.functions.text import NA
from tideway.operators.joins import join_known
from tideway.plans.shipments import flatten_shipments
from tideway.sources.tables import read_source

LANE = ("carrier_service_level_id", "origination_state", "destination_state")


def not_cancelled() -> Column:
    """Shipments that are not cancelled; an unknown state counts as live."""
    return ~F.col("shipment_state").eqNullSafe("cancelled")


def exceptions(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per shipment and reason why someone should look after it, with whom and where to call.

    Reasons: the carrier reports an exception; the arrival was moved to a
    later day; it is overdue on `as_of`; an action was forced by hand; it was
    reactivated. A reason whose facts are missing does not hold.
    """
    reasons = {
        "exception": F.col("shipment_state") == "exception",
        "moved": F.col("arrival_date") > F.col("original_arrival_date"),
        "overdue": F.col("delivered_at").isNull() & not_cancelled() & (F.col("arrival_date") < F.lit(as_of)),
        "forced": F.col("forced_action").isNotNull(),
        "reactivated": F.col("reactivated"),
    }
    held = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()]))
    return facts.select(
        "shipment_id", F.explode(held).alias("reason"), "leg_id", "carrier_service_level_id", "traveler_id", "user_id",
        "club_session_id", "micro_site_id", "destination_name",
        F.col("full_destination_address_line").alias("destination_address"),
    )


def lane_padding(facts: DataFrame, share: float = 0.95) -> DataFrame:
    """Days to add to the carrier's transit time on each lane so that `share` of the parcels arrive in time.

    Deliveries are first counted per lane and number of days needed, which
    Spark combines before it shuffles; the exact quantile is then read off a
    running count over those few rows, however busy the lane is.
    """
    taken = F.datediff("delivered_date", "ship_date")
    delivered = facts.where(
        F.col("delivered_at").isNotNull() & F.col("ship_date").isNotNull() & F.col("transit_days").isNotNull() & not_cancelled()
    )
    needed = F.greatest(taken - F.col("transit_days"), F.lit(0)).cast("bigint").alias("needed")
    histogram = delivered.groupBy(*LANE, needed).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("padding_days").alias("padding"), F.count("padding_days").alias("padded"),
        F.count_if(taken <= F.col("transit_days") + F.coalesce("padding_days", F.lit(0))).alias("on_time"),
    )
    lane = Window.partitionBy(*LANE)
    reached = F.sum("n").over(lane.orderBy("needed")) >= F.sum("n").over(lane) * F.lit(Decimal(str(share)))
    return histogram.withColumn("reached", reached).groupBy(*LANE).agg(
        F.sum("n").alias("deliveries"),
        F.try_divide(F.sum("padding"), F.sum("padded")).alias("mean_padding_days"),
        (F.sum("on_time") / F.sum("n")).alias("on_time_rate"),
        F.min(F.when(F.col("reached"), F.col("needed"))).alias("needed_padding_days"),
    )


def label_lines(ledger: DataFrame) -> DataFrame:
    """Booked and cancelled label lines of the raw ledger; copies of a line count once."""
    return ledger.where(
        (F.col("v5_product_type") == "V5::Label") & F.col("state").isin("enqueued", "cancelled")
    ).select("internal_transaction_id", "order_id", "order_line_item_price_cents", "cost_cents").distinct()


def refund_claims(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parcels that arrived after the carrier's own estimate, with their share of the order's label cost.

    Deliveries entered by hand are left out, since no carrier reported them.
    """
    late = facts.where(
        (F.col("delivered_date") > F.col("estimated_carrier_delivery_date")) & not_cancelled()
        & F.nullif("carrier_tracking_id", F.lit(NA)).isNotNull()
        & F.col("force_delivered_at").isNull() & F.col("forced_delivered_date").isNull()
    )
    parcels = facts.where(not_cancelled() & F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_order")).agg(
        F.count(F.lit(1)).alias("_parcels"))
    costs = label_lines(ledger).groupBy(F.col("order_id").alias("_order")).agg(
        (F.sum(F.coalesce("cost_cents", F.lit(0))) / 100).alias("_cost"))
    per_order = costs.join(parcels, "_order").select("_order", (F.col("_cost") / F.col("_parcels")).alias("label_cost"))
    return join_known(late, per_order, F.col("order_id"), "_order", spread="shipment_id").select(
        "shipment_id", "order_id", "carrier_id", "carrier_service_level_id", "carrier_tracking_id", "in_transit_date",
        F.col("estimated_carrier_delivery_date").alias("promised_date"), "delivered_date",
        F.datediff("delivered_date", "estimated_carrier_delivery_date").cast("bigint").alias("days_late"), "label_cost",
    )


def billing_gaps(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders that were shipped but not billed, or billed but not shipped.

    Both sides are summed per order before they meet. Shipments without an
    order number count together as one order.
    """
    billed = label_lines(ledger).groupBy(F.col("order_id").alias("_billed_order")).agg(
        (F.sum("order_line_item_price_cents") / 100).alias("billed"))
    shipped = facts.groupBy("order_id").agg(
        F.count_if(not_cancelled()).alias("live_shipments"), F.count_if(~not_cancelled()).alias("cancelled_shipments"))
    orders = shipped.join(billed, F.col("order_id") == F.col("_billed_order"), "full").select(
        F.coalesce("order_id", "_billed_order").alias("order_id"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("live_shipments", "cancelled_shipments")],
        F.coalesce("billed", F.lit(0.0)).alias("billed"),
    )
    live, cancelled, amount = F.col("live_shipments"), F.col("cancelled_shipments"), F.col("billed")
    issue = (
        F.when((live > 0) & (amount <= 0), F.lit("shipped_not_billed"))
        .when((amount > 0) & (live == 0) & (cancelled > 0), F.lit("refund_due"))
        .when((amount > 0) & (live == 0), F.lit("never_shipped"))
    )
    return orders.select("order_id", issue.alias("issue"), "live_shipments", "cancelled_shipments", "billed").where(
        F.col("issue").isNotNull())


# ---- jobs over a landing folder -------------------------------------------------------------


def _facts(spark, sf_dir: str) -> DataFrame:
    return flatten_shipments(read_source(spark, sf_dir, "v5_shipments"))


def shipment_exceptions(spark, sf_dir: str) -> DataFrame:
    """Every shipment in trouble, and why."""
    return exceptions(_facts(spark, sf_dir), DEFAULT.as_of_date)


def lane_padding_advice(spark, sf_dir: str) -> DataFrame:
    """Padding days that each lane needs."""
    return lane_padding(_facts(spark, sf_dir))


def carrier_refund_claims(spark, sf_dir: str) -> DataFrame:
    """Late parcels to claim from carriers."""
    return refund_claims(_facts(spark, sf_dir), read_source(spark, sf_dir, "ledger_lines"))


def order_billing_reconciliation(spark, sf_dir: str) -> DataFrame:
    """Orders whose parcels and billing disagree."""
    return billing_gaps(_facts(spark, sf_dir), read_source(spark, sf_dir, "ledger_lines"))
