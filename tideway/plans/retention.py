"""What customers do after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.text import na
from tideway.sources.tables import read_source


def purchase_cohorts(raw_ledger: DataFrame) -> DataFrame:
    """How many first-time customers order again, and for how much, in each month after their first order.

    Counts non-pro users with a brand. An order counts in the month of its
    first line if its lines sum to more than nothing. Every month up to the
    last with an order has a row, also where nobody of the cohort ordered.
    Lines are summed per order and then per user and month before any step
    that gathers a user's rows, so fleet accounts stay small.
    """
    lines = raw_ledger.where(F.col("user_is_pro").eqNullSafe(False)).select(
        "internal_transaction_id", na(F.col("brand")).alias("brand"), na(F.col("user_id")).alias("user_id"), "order_id",
        "transaction_date_financial", "order_line_item_price_cents",
    ).where("brand is not null and user_id is not null").distinct()
    orders = lines.groupBy("brand", "user_id", "order_id").agg(
        F.sum("order_line_item_price_cents").alias("cents"), F.trunc(F.min("transaction_date_financial"), "month").alias("month")
    ).where("cents > 0")
    active = orders.groupBy("brand", "user_id", "month").agg(F.sum("cents").alias("cents"))
    first = F.min("month").over(Window.partitionBy("brand", "user_id"))  # at most a row for each month
    counted = active.withColumn("cohort_month", first).groupBy("brand", "cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("cents").alias("cents")
    )

    def months_since(month: str):
        return F.round(F.months_between(F.col(month), F.col("cohort_month"))).cast("bigint")

    last = counted.agg(F.max("month").alias("last"))  # one row
    cohorts = counted.where("month = cohort_month").select("brand", "cohort_month", F.col("active_users").alias("cohort_users"))
    calendar = cohorts.crossJoin(F.broadcast(last)).select(
        "brand", "cohort_month", "cohort_users", F.explode(F.sequence(F.lit(0).cast("bigint"), months_since("last"))).alias("months_since")
    )
    seen = counted.select("brand", "cohort_month", months_since("month").alias("months_since"), "active_users", "cents")
    users = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return calendar.join(seen, ["brand", "cohort_month", "months_since"], "left").select(
        "brand", "cohort_month", "months_since", "cohort_users", users.alias("active_users"),
        (users / F.col("cohort_users")).alias("retention"), (F.coalesce("cents", F.lit(0)) / 100).alias("revenue"),
    )


def repeat_purchase_cohorts(spark, sf_dir: str) -> DataFrame:
    """Monthly retention and revenue of first-time customers per brand."""
    return purchase_cohorts(read_source(spark, sf_dir, "ledger_lines"))
