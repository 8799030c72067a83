"""Whole journeys and tracking health, from the unified events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.plans.attribution import ORGANIC, POST, identify, milestones
from tideway.plans.events import web_events_unify
from tideway.sources.sinks import stage_table
from tideway.sources.tables import read_source


def channel_paths(identity: DataFrame, events: DataFrame) -> DataFrame:
    """Which sequences of marketing channels lead to sign-ups per brand, how often, and how long they take.

    A journey is one (brand, user) with the eligible touches of all its
    devices, from the day of the device's first event to the sign-up day.
    Equal neighbours are named once. Touches are put in order within each day
    first, so a device with a large share of all touches is many small sorts;
    the days' shortened paths are then strung together.
    """
    devices = identity.where((F.col("user_type") == POST) & F.col("brand").isNotNull()).select(
        "brand", "user_id", "anonymous_id", F.to_date("first_event_at").alias("since"), F.to_date("user_created_at").alias("until"), "user_created_at"
    ).distinct()
    journeys = devices.groupBy("brand", "user_id").agg(F.min("user_created_at").alias("created"))
    touches = events.where("is_non_email_source").select("anonymous_id", "feed", "id", "timestamp_utc", "channel", F.to_date("timestamp_utc").alias("day"))
    met = devices.join(touches, "anonymous_id").where("day between since and until")
    met = met.select("brand", "user_id", "day", "timestamp_utc", "id", "feed", "channel").distinct()
    within_day = Window.partitionBy("brand", "user_id", "day").orderBy("timestamp_utc", "id", "feed")
    new = ~F.col("channel").eqNullSafe(F.lag("channel").over(within_day))
    step = F.when(F.col("new"), F.struct("timestamp_utc", "id", "feed", "channel"))
    days = met.withColumn("new", new).groupBy("brand", "user_id", "day").agg(
        F.sort_array(F.collect_list(step)).alias("steps"), F.count(F.lit(1)).alias("touches"), F.min("timestamp_utc").alias("first")
    )
    strung = days.groupBy("brand", "user_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("day", "steps"))), lambda d: d["steps"]["channel"])).alias("channels"),
        F.sum("touches").alias("touches"), F.min("first").alias("first"),
    )
    path = F.array_join(F.filter("channels", lambda c, i: (i == 0) | (c != F.get("channels", i - 1))), " > ")
    waited = (F.unix_micros("created") - F.unix_micros("first")) / 86_400_000_000
    rows = journeys.join(strung, ["brand", "user_id"], "left").select(
        "brand", F.coalesce(path, F.lit(ORGANIC)).alias("path"), F.coalesce("touches", F.lit(0)).alias("touches"), waited.alias("days")
    )
    return rows.groupBy("brand", "path").agg(
        F.count(F.lit(1)).alias("users"), F.avg("touches").alias("mean_touches"), F.avg("days").alias("mean_days")
    )


def tracking_gaps(events: DataFrame, drop_share: float = 0.5, min_expected: float = 10) -> DataFrame:
    """Days on which a brand sent far fewer events of a kind than on the same weekday of the four weeks before.

    Each (brand, event) has a row for every day from its first event to the
    last day of any, so a tag that falls silent is noticed. `expected` is the
    median of the four earlier days; a day is judged once all four exist.
    """
    counts = events.where("brand is not null").groupBy("brand", "event", F.to_date("timestamp_utc").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    last = counts.agg(F.max("day").alias("last"))  # one row
    series = counts.groupBy("brand", "event").agg(F.min("day").alias("first")).crossJoin(F.broadcast(last))
    calendar = series.select("brand", "event", F.explode(F.sequence("first", "last")).alias("day"))
    same = calendar["brand"].eqNullSafe(counts["brand"]) & calendar["event"].eqNullSafe(counts["event"]) & (calendar["day"] == counts["day"])
    dense = calendar.join(counts, same, "left").select(calendar["brand"], calendar["event"], calendar["day"], F.coalesce("events", F.lit(0)).alias("events"))
    by_day = Window.partitionBy("brand", "event").orderBy("day")  # a row for each day
    weeks = F.sort_array(F.array(*[F.lag("events", 7 * k).over(by_day) for k in range(1, 5)]))
    judged = dense.withColumn("weeks", weeks).where("weeks[0] is not null")
    return judged.withColumn("expected", (F.col("weeks")[1] + F.col("weeks")[2]) / 2).where(
        (F.col("expected") >= min_expected) & (F.col("events") < drop_share * F.col("expected"))
    ).select("brand", "event", "day", "events", "expected")


def visits(events: DataFrame) -> DataFrame:
    """One row per visit (device and session): how it began, where it ended and what was done in it.

    The first and last event are found by aggregates that Spark combines before
    it shuffles, so a device or session with very many events is no burden.
    Events at the same time are ordered by id, then feed.
    """
    order = F.struct("timestamp_utc", "id", "feed")
    first = F.min_by(F.struct("brand", "channel", "source", "url"), order)
    did = {"signed_up": "sign_up", "began_checkout": "begin_checkout", "purchased": "purchase"}
    return events.where("session_id is not null").groupBy("anonymous_id", "session_id").agg(
        first.alias("first"), F.max_by("url", order).alias("exit_page"),
        F.min("timestamp_utc").alias("started_at"), F.max("timestamp_utc").alias("ended_at"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("feed") == "pageview").alias("pageviews"),
        *[(F.count_if(F.col("event") == name) > 0).alias(c) for c, name in did.items()],
        F.sum("revenue").cast("decimal(38,9)").alias("revenue"),
    ).select(
        "anonymous_id", "session_id", "first.brand", "first.channel", "first.source", F.col("first.url").alias("landing_page"),
        "exit_page", "started_at", "ended_at", "events", "pageviews", *did, "revenue",
    )


def unfinished_checkouts(events: DataFrame) -> DataFrame:
    """Checkouts that neither a purchase nor another checkout of the same device and brand followed within 24 hours.

    Of checkouts at the same time the one with the greatest id is the last try.
    Only the next day can matter, so events are compared per device, brand and
    day, with the following day's beside them; a busy device is many small sorts.
    """
    steps = events.where(F.col("event").isin("begin_checkout", "purchase")).select(
        "id", "anonymous_id", "brand", "user_id", "event", F.col("timestamp_utc").alias("checkout_at"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("before"),
    ).withColumn("day", F.date_sub(F.to_date("checkout_at"), F.col("before")))
    latest_first = Window.partitionBy("anonymous_id", "brand", "day").orderBy(F.col("checkout_at").desc())
    bought = F.min(F.when(F.col("event") == "purchase", F.col("checkout_at"))).over(latest_first)  # equal times included
    later = latest_first.orderBy(F.col("checkout_at").desc(), F.col("id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    retried = F.min(F.when(F.col("event") == "begin_checkout", F.col("checkout_at"))).over(later)
    limit = F.col("checkout_at") + F.expr("interval 24 hours")
    return steps.withColumns({"bought": bought, "retried": retried}).where(
        (F.col("event") == "begin_checkout") & (F.col("before") == 0)
        & ~F.coalesce(F.col("bought") <= limit, F.lit(False)) & ~F.coalesce(F.col("retried") <= limit, F.lit(False))
    ).select(F.col("id").alias("event_id"), "anonymous_id", "brand", "user_id", "checkout_at")


# ---- jobs over a landing folder -------------------------------------------------------------


def web_sessions(spark, sf_dir: str) -> DataFrame:
    """One row per website visit."""
    return visits(web_events_unify(spark, sf_dir))


def conversion_paths(spark, sf_dir: str) -> DataFrame:
    """Channel sequences that lead to sign-ups."""
    events = stage_table(web_events_unify(spark, sf_dir), "events")
    return channel_paths(identify(milestones(events), read_source(spark, sf_dir, "app_users")), events)


def tracking_gap_alerts(spark, sf_dir: str) -> DataFrame:
    """Days on which a tracking tag seems to have been broken."""
    return tracking_gaps(web_events_unify(spark, sf_dir))
