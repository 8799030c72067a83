"""Web events: de-duplication, conforming four feeds to one shape, labels and checks.

Tracking feeds re-deliver events (same id, later `loaded_at`, sometimes a
changed payload). Each job keeps the latest load per id, then classifies.
Filters that depend on the payload run after de-duplication, so an older
version of an event can never come back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.config import DEFAULT, TRACK_EXCLUDED_EVENTS, Settings
from tideway.functions.classify import UTM_LABELS, with_utm_labels
from tideway.functions.text import lookup
from tideway.functions.urls import landing_url, registrable_domain, url_host
from tideway.operators.top1 import first_per_key
from tideway.session import checkpoint_dir
from tideway.sources.sinks import read_partitions, replace_partitions
from tideway.sources.tables import read_source

# A revenue text is a plain decimal: optional sign, digits, optional point and digits, spaces around.
PLAIN_DECIMAL = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

UNIFIED_COLUMNS = (
    "id", "feed", "timestamp_utc", "timestamp_nyc", "session_id", "domain", "url", "anonymous_id", "user_id",
    "event", "revenue", "user_email", "referring_domain", "utm_medium", "utm_source", "utm_campaign", "utm_term",
    "brand", "channel", "source", "paid_digital", "is_paid_digital", "is_non_email_source", "is_transaction_email",
)


def page_domain(url: Column) -> Column:
    return registrable_domain(url_host(url))


def parse_revenue(text: Column) -> Column:
    """Revenue text as decimal(38,9); NULL unless it is a plain decimal number."""
    return F.when(F.regexp_like(text, F.lit(PLAIN_DECIMAL)), F.trim(text).try_cast("decimal(38,9)"))


def _track_feed(event: Column) -> Column:
    return (
        F.when(event == "purchase", F.lit("purchase"))
        .when(event == "generate_lead", F.lit("lead"))
        .when(event.isNull() | event.isin(*TRACK_EXCLUDED_EVENTS), F.lit(None).cast("string"))
        .otherwise(F.lit("track"))
    )


def conform_feeds(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Both raw feeds in one shape, with the feed each row belongs to.

    Page loads are the `pageview` feed. Track calls split into `purchase`,
    `lead` and `track`; a track call with no name or one of the excluded
    names belongs to no feed and is dropped before de-duplication.
    """
    common = ["id", "anonymous_id", "context_session_id", "context_page_url", "context_page_tab_url",
              "context_page_path", "timestamp", "loaded_at"]
    utm = ["context_campaign_medium", "context_campaign_source", "context_campaign_name", "context_campaign_term"]
    null_s = F.lit(None).cast("string")
    p = pages.select(
        *common, F.lit("pageview").alias("feed"), F.lit("pageview").alias("event"), "user_id",
        F.lit(None).cast("decimal(38,9)").alias("revenue"), null_s.alias("user_email"), "referring_domain", *utm,
    )
    t = tracks.withColumn("feed", _track_feed(F.col("event"))).where(F.col("feed").isNotNull())
    is_purchase = F.col("feed") == "purchase"
    tagged = F.col("feed") == "track"
    t = t.select(
        *common, "feed",
        F.when(is_purchase, F.lit("purchase")).when(F.col("feed") == "lead", F.lit("generate_lead"))
        .otherwise(F.col("event")).alias("event"),
        F.when(is_purchase, F.coalesce("user_id", "ecommerce_purchase_action_field_user_id"))
        .otherwise(F.col("user_id")).alias("user_id"),
        F.when(is_purchase, parse_revenue(F.col("ecommerce_purchase_action_field_revenue"))).alias("revenue"),
        F.when(F.col("feed") == "lead", F.col("user_email")).alias("user_email"),
        null_s.alias("referring_domain"),
        *[F.when(tagged, F.col(c)).alias(c) for c in utm],
    )
    return p.unionByName(t)


def latest_per_feed(rows: DataFrame) -> DataFrame:
    """The latest load of each (feed, id); rows equal in id and load time are copies.

    The id leads the key, as sorting goes by its first bytes, which tell events apart where the few feeds do not.
    """
    return first_per_key(rows, ["id", "feed"], [F.col("loaded_at").desc()])


def label_events(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Project conformed rows onto the unified event shape with brand and channel labels."""
    m, s, c = F.col("context_campaign_medium"), F.col("context_campaign_source"), F.col("context_campaign_name")
    domain = page_domain(F.col("context_page_url"))
    shaped = rows.select(
        "id", "feed",
        "loaded_at",
        F.col("timestamp").alias("timestamp_utc"),
        F.convert_timezone(F.lit("UTC"), F.lit(settings.report_zone), F.col("timestamp").cast("timestamp_ntz"))
        .alias("timestamp_nyc"),
        F.col("context_session_id").alias("session_id"),
        domain.alias("domain"),
        landing_url(F.col("context_page_tab_url"), F.col("context_page_path")).alias("url"),
        "anonymous_id", "user_id", "event", "revenue", "user_email", "referring_domain",
        m.alias("utm_medium"), s.alias("utm_source"), c.alias("utm_campaign"),
        F.col("context_campaign_term").alias("utm_term"),
    )
    shaped = shaped.withColumn("brand", lookup(F.col("domain"), settings.brand_by_domain))
    return with_utm_labels(shaped, "utm_medium", "utm_source", "utm_campaign")


def keep_tracked(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Drop events of unknown or blocked domains and events before tracking started."""
    domain = F.coalesce("domain", F.lit(""))  # named once, as it is parsed anew wherever a filter names it
    return events.where(
        ~domain.isin("", *settings.blocked_domains) & (F.col("timestamp_utc") >= F.lit(settings.tracking_start))
    )


def unify_events(
    pages: DataFrame, tracks: DataFrame, settings: Settings = DEFAULT, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The unified event table: one row per surviving (feed, id), labelled.

    `extra` adds working columns such as `loaded_at` of the kept version.
    """
    latest = latest_per_feed(conform_feeds(pages, tracks))
    return keep_tracked(label_events(latest, settings), settings).select(*UNIFIED_COLUMNS, *extra)


def stacked_tables(pages: DataFrame, tracks: DataFrame, columns: list[str]) -> DataFrame:
    """Both raw tables stacked with a `table_name` column; missing columns are NULL."""
    p = pages.withColumn("table_name", F.lit("page_views"))
    t = tracks.withColumn("table_name", F.lit("track_events"))
    if "event" in columns:
        p = p.withColumn("event", F.lit("pageview"))
    p = p.select("table_name", *[c for c in columns if c in p.columns])
    t = t.select("table_name", *[c for c in columns if c in t.columns])
    return p.unionByName(t, allowMissingColumns=True)


def dedup_latest(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Latest version of every event id per table, with the number of versions seen.

    The version count and the latest row come from one window pass over
    (table, id), so re-deliveries cost one shuffle.
    """
    from pyspark.sql import Window

    rows = stacked_tables(pages, tracks, ["id", "loaded_at", "anonymous_id", "user_id", "event", "timestamp"])
    w = Window.partitionBy("table_name", "id")
    ranked = rows.withColumn("versions", F.count(F.lit(1)).over(w)).withColumn(
        "_rn", F.row_number().over(w.orderBy(F.col("loaded_at").desc()))
    )
    return ranked.where(F.col("_rn") == 1).select(
        "table_name", "id", "loaded_at", "anonymous_id", "user_id", "event", "timestamp", "versions"
    )


def url_parts(pages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Registrable domain, brand and landing URL of each distinct page load."""
    domain = page_domain(F.col("context_page_url"))
    # copies share (id, loaded_at), so a distinct over the narrow output keeps one row per load
    return pages.select(
        "id", "loaded_at",
        domain.alias("domain"),
        lookup(domain, settings.brand_by_domain).alias("brand"),
        landing_url(F.col("context_page_tab_url"), F.col("context_page_path")).alias("url"),
    ).distinct()


def classify_utm(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Channel, source and eligibility labels of every distinct (table, id, load)."""
    rows = stacked_tables(
        pages, tracks, ["id", "loaded_at", "context_campaign_medium", "context_campaign_source", "context_campaign_name"]
    )
    labeled = with_utm_labels(rows, "context_campaign_medium", "context_campaign_source", "context_campaign_name")
    return labeled.select("table_name", "id", "loaded_at", *UTM_LABELS).distinct()


def quarantine(pages: DataFrame, tracks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw rows the unified table cannot use, one row per failed check with its reason."""
    rows = stacked_tables(
        pages, tracks,
        ["id", "loaded_at", "timestamp", "context_page_url", "event", "ecommerce_purchase_action_field_revenue"],
    )
    rows = rows.withColumn("domain", page_domain(F.col("context_page_url")))
    domain, revenue = F.col("domain"), F.col("ecommerce_purchase_action_field_revenue")
    checks = [
        ("no_domain", domain.isNull()),
        ("blocked_domain", domain.isin(*settings.blocked_domains)),
        ("before_tracking_start", F.col("timestamp") < F.lit(settings.tracking_start)),
        ("bad_revenue", (F.col("event") == "purchase") & revenue.isNotNull() & ~F.regexp_like(revenue, F.lit(PLAIN_DECIMAL))),
        ("no_event_name", (F.col("table_name") == "track_events") & F.col("event").isNull()),
        ("loaded_before_event", F.col("loaded_at") < F.col("timestamp")),
    ]
    reasons = F.array_remove(F.array(*[F.when(cond, F.lit(name)).otherwise("") for name, cond in checks]), "")
    return rows.select("table_name", "id", "loaded_at", F.explode(reasons).alias("reason")).distinct()


def loads_between(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose load date (UTC) lies in [start, end].

    Written as a range on the load time itself, so the predicate reaches the
    Parquet scan and skips row groups (and, on a table partitioned by load
    time, whole partitions) outside the window.
    """
    lo = dt.datetime.combine(start, dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return df.where((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))


# ---- jobs over a landing folder -------------------------------------------------------------


def _feeds(spark, sf_dir):
    return read_source(spark, sf_dir, "page_views"), read_source(spark, sf_dir, "track_events")


def web_events_unify(spark, sf_dir: str) -> DataFrame:
    """Unified, de-duplicated and labelled web events."""
    return unify_events(*_feeds(spark, sf_dir))


def event_dedup_latest(spark, sf_dir: str) -> DataFrame:
    """Latest version of each tracking event per table."""
    return dedup_latest(*_feeds(spark, sf_dir))


def page_url_parts(spark, sf_dir: str) -> DataFrame:
    """Domain, brand and landing URL per page load."""
    return url_parts(read_source(spark, sf_dir, "page_views"))


def utm_channel_classify(spark, sf_dir: str) -> DataFrame:
    """Channel labels per tracking row."""
    return classify_utm(*_feeds(spark, sf_dir))


def event_quarantine(spark, sf_dir: str) -> DataFrame:
    """Tracking rows set aside, with reasons."""
    return quarantine(*_feeds(spark, sf_dir))


def recent_loads_refresh(spark, sf_dir: str, as_of: dt.date = dt.date(2024, 12, 31), days: int = 10) -> DataFrame:
    """Unified events rebuilt from the last `days` load days only."""
    start = as_of - dt.timedelta(days=days)
    pages, tracks = _feeds(spark, sf_dir)
    events = unify_events(loads_between(pages, start, as_of), loads_between(tracks, start, as_of), extra=("loaded_at",))
    return events.select("feed", "id", "loaded_at", "timestamp_utc", "brand", "channel", "event")


def approx_daily_visitors(spark, sf_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct visiting devices per brand and UTC day, from mergeable HLL sketches."""
    pages = read_source(spark, sf_dir, "page_views")
    domain = page_domain(F.col("context_page_url"))
    rows = pages.select(
        lookup(domain, DEFAULT.brand_by_domain).alias("brand"), F.to_date("timestamp").alias("day"), "anonymous_id"
    )
    return rows.groupBy("brand", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("anonymous_id", lg_k)).alias("visitors")
    )


def top_landing_pages(pages: DataFrame, k: int = 20, tracked: int = 10000, settings: Settings = DEFAULT) -> DataFrame:
    """Most viewed landing URLs per brand and month, from Spark's frequent-items sketch.

    Each page load counts once (its latest delivery). The sketch tracks
    `tracked` URLs per group, so its size does not grow with the data, and
    estimates stay well within 1% of the group's views.
    """
    latest = first_per_key(pages, ["id"], [F.col("loaded_at").desc()])
    domain = page_domain(F.col("context_page_url"))
    rows = latest.select(
        lookup(domain, settings.brand_by_domain).alias("brand"),
        landing_url(F.col("context_page_tab_url"), F.col("context_page_path")).alias("url"),
        F.trunc(F.to_date("timestamp"), "month").alias("month"),
    ).where(F.col("brand").isNotNull() & F.col("url").isNotNull())
    top = rows.groupBy("brand", "month").agg(F.expr(f"approx_top_k(url, {k}, {tracked})").alias("top"))
    return top.select("brand", "month", F.posexplode("top").alias("at", "page")).select(
        "brand", "month", (F.col("at") + 1).alias("rank"), F.col("page.item").alias("url"), F.col("page.count").alias("views")
    )


def approx_top_landing_pages(spark, sf_dir: str) -> DataFrame:
    """Approximate top-20 landing URLs per brand and month."""
    return top_landing_pages(read_source(spark, sf_dir, "page_views"))


def insert_new_events(spark, path: str, batches: DataFrame, keys: tuple[str, ...] = ("table_name", "id")) -> DataFrame:
    """Insert-only merge of load batches into the event table at `path`; returns the table.

    The table is partitioned by `batch_id` (text), and a merge writes only the
    partitions of its own batches. A row whose key another batch has brought
    is ignored (no update). Among new keys the earliest batch that carries the
    key wins, and within it the row with the greatest `loaded_at`. So several
    batches at once give the same table as one after another, and a batch
    applied again, also after a stop half-way, replaces itself by equal rows.
    """
    chosen = first_per_key(batches, list(keys), [F.col("batch_id").asc(), F.col("loaded_at").desc()])
    held = read_partitions(spark, path, like=chosen)
    if held is not None:
        other = held.select(*keys, F.col("batch_id").alias("_other"))
        same = [chosen[k] == other[k] for k in keys]
        chosen = chosen.join(other, reduce(Column.__and__, same) & (chosen["batch_id"] != other["_other"]), "left_anti")
    replace_partitions(chosen, path, ["batch_id"])
    return read_partitions(spark, path, like=chosen)


def event_append_merge(spark, sf_dir: str, history_until: dt.datetime = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc),
                       path: str | None = None) -> DataFrame:
    """A kept event table from the landed loads: the history up to a date, then the loads of each later day merged in.

    The history holds the latest version of each event loaded before
    `history_until`; later days only add events that it does not hold.
    """
    path = path or f"{checkpoint_dir(spark)}/event-append-merge-{uuid.uuid4().hex}"
    columns = ["id", "loaded_at", "anonymous_id", "user_id", "timestamp"]
    rows = stacked_tables(*_feeds(spark, sf_dir), columns)
    cut = F.lit(history_until)
    day = F.when(F.col("loaded_at") >= cut, F.date_format("loaded_at", "yyyy-MM-dd")).otherwise("history")
    batches = rows.withColumn("batch_id", day)
    insert_new_events(spark, path, batches.where(F.col("loaded_at") < cut))
    return insert_new_events(spark, path, batches.where(F.col("loaded_at") >= cut)).select("table_name", *columns)
