"""Streaming web events and per-device milestones.

The event state is a log of conformed rows with a partition for each
micro-batch, so a batch costs a write of its own size and a repeated one
replaces itself; the unified table is the latest version per (feed, id) read
from that log, so a re-delivery replaces the earlier version whenever it
arrives. Tables derived per device (milestones, abandoned checkouts) are
recomputed only for the devices a batch touched and written only to their
partitions, which also withdraws rows that no longer hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from tideway.config import DEFAULT, Settings
from tideway.operators.joins import join_known
from tideway.plans.attribution import milestones
from tideway.plans.events import conform_feeds, keep_tracked, label_events, latest_per_feed
from tideway.plans.journeys import unfinished_checkouts
from tideway.session import checkpoint_dir
from tideway.sources.sinks import read_partitions, replace_partitions, stage_table, unstage
from tideway.sources.tables import read_source, read_source_stream, schema_of
from tideway.streaming.runner import run_available

STREAM_EVENT_COLUMNS = ("feed", "id", "loaded_at", "timestamp_utc", "anonymous_id", "user_id", "event", "brand",
                        "channel", "source")
STREAM_MILESTONE_COLUMNS = ("anonymous_id", "brand", "unq_users", "user_id", "first_event_at", "first_sign_up_at",
                            "first_purchase_at", "total_rs_revenue")


DEVICE_BUCKETS = 64


def device_bucket(col: str = "anonymous_id"):
    """Hash bucket of a device id; the event log is partitioned by it."""
    return F.pmod(F.xxhash64(col), F.lit(DEVICE_BUCKETS)).cast("int")


class EventLog:
    """Conformed, labelled event rows of every delivery, partitioned by source table, micro-batch and device bucket.

    Work restricted to a few devices reads only their buckets.
    """

    def __init__(self, spark, base: str, settings: Settings = DEFAULT):
        self.spark, self.path, self.settings = spark, base, settings

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Log one micro-batch of conformed rows."""
        table = F.when(F.col("feed") == "pageview", "page_views").otherwise("track_events")
        labelled = label_events(rows, self.settings).withColumns({"_table": table, "_batch": F.lit(batch_id), "_bucket": device_bucket()})
        replace_partitions(labelled, self.path, ["_table", "_batch", "_bucket"])

    def rows(self) -> DataFrame | None:
        return read_partitions(self.spark, self.path)

    def unified(self) -> DataFrame | None:
        """Latest delivery of each (feed, id), of tracked domains and times."""
        rows = self.rows()
        return None if rows is None else keep_tracked(latest_per_feed(rows), self.settings)


def stream_events(spark, sf_dir: str, base: str, settings: Settings = DEFAULT, after=None,
                  tables: tuple[str, ...] = ("page_views", "track_events")) -> EventLog:
    """Stream the tracking tables into the event log under `base` (resumable); `after` is called with each batch's id once it is logged.

    The tables are one stream, so a batch holds the new rows of all of them and
    what is derived from the log is brought up to date once, not once per table.
    """
    log = EventLog(spark, f"{base}/events", settings)
    streams = [read_source_stream(spark, sf_dir, name).withColumn("_source", F.lit(name)) for name in tables]

    def sink(batch: DataFrame, batch_id: int) -> None:
        feeds = [
            batch.where(F.col("_source") == name).select(*schema_of(name).names) if name in tables
            else spark.createDataFrame([], schema_of(name))
            for name in ("page_views", "track_events")
        ]
        log.append(conform_feeds(*feeds), batch_id)
        if after is not None:
            after(batch_id)

    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    run_available(stacked, sink, f"{base}/_checkpoints/events")
    return log


class DeviceTable:
    """What `derive` makes of each device's events, partitioned by device bucket; a batch replaces the buckets of its devices."""

    def __init__(self, spark, base: str, derive: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.derive = spark, base, derive

    def follow(self, log: EventLog, batch_id: int) -> None:
        """Refresh the devices of a logged batch, and those that held an earlier version of its events.

        The batch is read back from the log, as its source would be read anew for
        every use. The first batch (id 0) has no earlier versions to look for.
        """
        rows = log.rows()
        new, old = rows.where(F.col("_batch") == batch_id), rows.where(F.col("_batch") != batch_id)
        touched = new.select("anonymous_id")
        if batch_id > 0:
            touched = touched.unionByName(old.join(new.select("id"), "id", "left_semi").select("anonymous_id"))
        devices = stage_table(touched.distinct().withColumn("_bucket", device_bucket()), "devices")
        buckets = [r["_bucket"] for r in devices.select("_bucket").distinct().collect()]
        versions = new.where(F.col("id").isNotNull())
        if batch_id > 0:
            # only events that ever sat on a touched device can change its summary:
            # de-duplicate just their versions instead of the whole history. The
            # touched buckets (at most DEVICE_BUCKETS values) prune the log scan.
            on_devices = old.where(F.col("_bucket").isin(*buckets)).join(devices, ["_bucket", "anonymous_id"], "left_semi")
            ids = on_devices.select("feed", "id").unionByName(new.select("feed", "id")).distinct()
            versions = versions.unionByName(old.join(ids, ["feed", "id"], "left_semi"))
        events = keep_tracked(latest_per_feed(versions), log.settings).join(
            devices, ["_bucket", "anonymous_id"], "left_semi"
        )
        # a device without results keeps a row with NULLs, so that its bucket is written too
        fresh = devices.join(self.derive(events), "anonymous_id", "left")
        current = read_partitions(self.spark, self.path, like=fresh)
        if current is not None:
            kept = current.where(F.col("_bucket").isin(*buckets)).join(devices, ["_bucket", "anonymous_id"], "left_anti")
            fresh = kept.unionByName(fresh)
        replace_partitions(fresh, self.path, ["_bucket"])
        unstage(devices)

    def read(self) -> DataFrame | None:
        return read_partitions(self.spark, self.path)


def checkout_state(events: DataFrame) -> DataFrame:
    """Unfinished checkouts of each device, beside the time of its last event; a device without any has one row."""
    last = events.groupBy("anonymous_id").agg(F.max("timestamp_utc").alias("last_event_at"))
    return last.join(unfinished_checkouts(events), "anonymous_id", "left")


# ---- jobs over a landing folder -------------------------------------------------------------


def _base(spark, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stream_web_events(spark, sf_dir: str, base: str | None = None) -> DataFrame:
    """Unified events maintained from the tracking tables read as streams."""
    log = stream_events(spark, sf_dir, base or _base(spark, "stream-web-events"))
    return log.unified().select(*STREAM_EVENT_COLUMNS)


def stream_visitor_milestones(spark, sf_dir: str, base: str | None = None) -> DataFrame:
    """Device milestones kept current as tracking events stream in."""
    base = base or _base(spark, "stream-visitor-milestones")
    summaries = DeviceTable(spark, f"{base}/milestones", milestones)
    log = EventLog(spark, f"{base}/events")
    stream_events(spark, sf_dir, base, after=lambda batch_id: summaries.follow(log, batch_id))
    return summaries.read().where("first_event_at is not null").select(*STREAM_MILESTONE_COLUMNS)


def stream_abandoned_checkouts(spark, sf_dir: str, base: str | None = None) -> DataFrame:
    """Checkouts that no purchase followed within a day, with the account's e-mail, while events stream in.

    A checkout is listed once the newest event of all is a day later than it
    or more; a late purchase, or a new delivery of the event, withdraws it.
    """
    base = base or _base(spark, "stream-abandoned-checkouts")
    state = DeviceTable(spark, f"{base}/checkouts", checkout_state)
    log = EventLog(spark, f"{base}/events")
    stream_events(spark, sf_dir, base, after=lambda batch_id: state.follow(log, batch_id), tables=("track_events",))
    rows = state.read()
    newest = rows.agg(F.max("last_event_at").alias("newest"))  # one row
    closed = rows.join(F.broadcast(newest), F.col("checkout_at") <= F.col("newest") - F.expr("interval 24 hours"))
    accounts = read_source(spark, sf_dir, "app_users").select(F.col("_id").alias("_account"), "email")
    return join_known(closed, accounts, F.col("user_id"), "_account", spread="event_id").select(
        "event_id", "anonymous_id", "brand", "user_id", "email", "checkout_at")
