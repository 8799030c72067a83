"""Month-to-date spend pacing kept current as ad report rows stream in.

Report rows of both feeds are logged, a partition for each micro-batch, and
the pacing table is computed from the log when it is read. Spend reports are
campaign-day grained (their size follows the number of campaigns and days, not
traffic), and the Google campaign directory depends on every report date, so
the log is small and any new row can change any month.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.plans.spend import all_spend
from tideway.session import checkpoint_dir
from tideway.sources.sinks import read_partitions, replace_partitions
from tideway.sources.tables import read_source_stream, schema_of
from tideway.streaming.runner import run_available

FEEDS = ("google_campaign_daily", "platform_spend_daily")


def pacing(spend: DataFrame) -> DataFrame:
    """Day spend and month-to-date spend per brand, source and date."""
    daily = spend.groupBy("brand", "source", F.trunc("spend_date", "month").alias("month"), "spend_date").agg(
        F.sum("spend").alias("day_spend")
    )
    w = Window.partitionBy("brand", "source", "month").orderBy("spend_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("month_to_date", F.sum("day_spend").over(w))


def current_pacing(spark, base: str) -> DataFrame:
    """The pacing table over every report row logged under `base`."""
    logs = [read_partitions(spark, f"{base}/{feed}") for feed in FEEDS]
    rows = [spark.createDataFrame([], schema_of(feed)) if log is None else log.drop("_batch") for feed, log in zip(FEEDS, logs)]
    return pacing(all_spend(*rows))


def stream_spend_pacing(spark, sf_dir: str, base: str | None = None) -> DataFrame:
    """Month-to-date spend per brand and source from ad reports read as streams."""
    base = base or f"{checkpoint_dir(spark)}/stream-spend-{uuid.uuid4().hex}"
    for feed in FEEDS:
        def sink(batch: DataFrame, batch_id: int, path: str = f"{base}/{feed}") -> None:
            replace_partitions(batch.withColumn("_batch", F.lit(batch_id)), path, ["_batch"])

        run_available(read_source_stream(spark, sf_dir, feed), sink, f"{base}/_checkpoints/{feed}")
    return current_pacing(spark, base).select("brand", "source", "month", "spend_date", "day_spend", "month_to_date")
