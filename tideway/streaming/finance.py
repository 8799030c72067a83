"""Daily finance KPIs kept current as ledger lines stream in.

Distinct counts and the order rules depend on a whole group, so a batch
cannot be folded into running totals. Instead every line is logged in the
partition of its month and micro-batch, and each batch recomputes exactly the
groups (brand, carrier, display name, payment method, day) its lines belong
to, replacing only those months of the metrics table. A late cancellation for
an old day therefore updates that day's row, and a repeated batch replaces itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.plans.finance import METRIC_KEYS, finance_metrics
from tideway.plans.ledger import normalize_ledger
from tideway.session import checkpoint_dir
from tideway.sources.sinks import read_partitions, replace_partitions
from tideway.sources.tables import read_source_stream
from tideway.streaming.runner import run_available

GROUP = (*METRIC_KEYS, "transaction_financial_date")


def _null_safe_keys(left: DataFrame, right: DataFrame, keys) -> object:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class FinanceStream:
    def __init__(self, spark, base: str):
        self.spark, self.lines, self.metrics = spark, f"{base}/lines", f"{base}/metrics"

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        month = F.trunc("transaction_financial_date", "month")
        clean = normalize_ledger(batch).withColumns({"_month": month, "_batch": F.lit(batch_id)})
        replace_partitions(clean, self.lines, ["_month", "_batch"])
        groups = clean.select(*GROUP, "_month").distinct()
        all_lines = read_partitions(self.spark, self.lines, like=clean)
        cond = [all_lines["_month"] == groups["_month"]] + [all_lines[k].eqNullSafe(groups[k]) for k in GROUP]
        affected = all_lines.join(groups, cond, "left_semi").drop("_month", "_batch")
        table = finance_metrics(affected, "transaction_financial_date").withColumn("_month", F.trunc("report_date", "month"))
        current = read_partitions(self.spark, self.metrics, like=table)
        if current is not None:
            months = groups.select("_month").distinct()
            g = groups.drop("_month").withColumnRenamed("transaction_financial_date", "report_date")
            kept = current.join(months, "_month", "left_semi")
            kept = kept.join(g, _null_safe_keys(kept, g, (*METRIC_KEYS, "report_date")), "left_anti")
            table = kept.select(table.columns).unionByName(table)
        replace_partitions(table, self.metrics, ["_month"])


def stream_finance_daily(spark, sf_dir: str, base: str | None = None) -> DataFrame:
    """Financial-date KPIs maintained from the ledger read as a stream."""
    base = base or f"{checkpoint_dir(spark)}/stream-finance-{uuid.uuid4().hex}"
    job = FinanceStream(spark, base)
    run_available(read_source_stream(spark, sf_dir, "ledger_lines"), job.sink, f"{base}/_checkpoint")
    return read_partitions(spark, job.metrics).drop("_month")
