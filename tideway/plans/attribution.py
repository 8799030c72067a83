"""Identity and first-touch attribution: from unified events to one row per brand and user.

Stages, each a DataFrame over the previous ones:

1. `milestones`: per (device, brand) first times of each funnel step.
2. `identify`: link a device to accounts by its own user id and by its lead
   e-mail, and label it prospect or new user.
3. `first_touches`: the earliest eligible tagged visit of each device.
4. `backfill_missing_users`: an organic stand-in row for recent accounts no
   device links to.
5. `merge_devices`: one row per (brand, user), preferring the earliest paid
   or tagged device.
6. `with_prospect_ltv`: revenue within 7..90 days of attribution, masked
   until each window has elapsed.

Heavy keys (a shared kiosk device, fleet accounts) are combined map-side:
touches are reduced to one candidate per device and day before the range
join, device choice uses `min` of a struct instead of a window sort, and LTV
joins a per-(user, brand, day) ledger summary instead of raw lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.config import DEFAULT, Settings
from tideway.functions.text import lookup
from tideway.operators.horizons import mask_before, window_sums
from tideway.operators.joins import join_known

POST = "user-created-post-rudder"
PROSPECT = "prospect"
ORGANIC = "Organic"
BACKFILL_DEVICE = "mongo_user_backfill"

MILESTONES = (
    "first_event_at", "first_login_at", "first_user_id_at", "first_sign_up_at", "first_generate_lead_at",
    "first_quote_at", "first_start_shipping_at", "first_begin_checkout_at", "first_purchase_at",
)

MILESTONE_COLUMNS = (
    "anonymous_id", "brand", "unq_users", "user_id", "unq_att_noemail_source", "unq_att_paid_source",
    *MILESTONES, "user_email", "total_rs_revenue",
)

IDENTITY_COLUMNS = (
    "anonymous_id", "brand", "user_id", "user_created_at", "registration_domain", "is_admin", "is_pro",
    "first_event_at", "first_user_id_at", "user_conversion_type", "user_type",
)

TOUCH_COLUMNS = ("attribution_at", "channel", "source", "utm_medium", "utm_source", "utm_campaign", "utm_term",
                 "landing_page")

# Columns every attributed visitor row carries from identity through device merging.
VISITOR_COLUMNS = (
    "anonymous_id", "brand", "user_id", "unq_users", "user_created_at", "user_email", "registration_domain",
    "is_admin", "is_pro", "unq_att_noemail_source", "unq_att_paid_source", *MILESTONES, "total_rs_revenue",
    "user_conversion_type", "user_type", *TOUCH_COLUMNS,
)

# Columns taken from the earliest device of a user, whatever the attribution.
ACCOUNT_COLUMNS = ("brand", "user_id", "user_created_at", "registration_domain", "is_admin", "is_pro")

LTV_COLUMNS = ("ltv_day7", "ltv_day14", "ltv_day30", "ltv_day60", "ltv_day90")

PROSPECT_COLUMNS = (
    "anonymous_id", "brand", "user_id", "user_created_at", "user_conversion_type", "user_type", "is_admin", "is_pro",
    *MILESTONES, *TOUCH_COLUMNS, "first_shipment_at", "first_transaction_at", *LTV_COLUMNS, "ltv_full",
)


def milestones(events: DataFrame) -> DataFrame:
    """Per (device, brand): first time of each funnel step, linked ids, source counts, revenue.

    A NULL brand is its own group. Event names match exactly. Events are
    first reduced to one row per device, brand, user id, source and e-mail, so
    the distinct counts read those few rows instead of every event. The e-mail
    is a key there because Spark sorts all events for the least of a text.
    """
    ev = F.col("event")
    steps = {
        "first_event_at": F.lit(True),
        "first_login_at": ev == "login",
        "first_user_id_at": F.col("user_id").isNotNull(),
        "first_sign_up_at": ev == "sign_up",
        "first_generate_lead_at": ev == "generate_lead",
        "first_quote_at": ev.isin("quick_quote", "pricing_page_quote"),
        "first_start_shipping_at": ev == "start_shipping",
        "first_begin_checkout_at": ev == "begin_checkout",
        "first_purchase_at": ev == "purchase",
    }
    by_source = events.groupBy("anonymous_id", "brand", "user_id", "utm_source", "user_email").agg(
        F.bool_or("is_non_email_source").alias("_non_email"),
        F.bool_or(F.col("paid_digital").isNotNull()).alias("_paid"),
        *[F.min(F.when(cond, F.col("timestamp_utc"))).alias(name) for name, cond in steps.items()],
        F.sum("revenue").alias("revenue"),
    )
    return by_source.groupBy("anonymous_id", "brand").agg(
        F.count_distinct("user_id").alias("unq_users"),
        F.min("user_id").alias("user_id"),
        # as filters, both counts of sources share one copy of the rows
        F.expr("count(DISTINCT utm_source) FILTER (WHERE _non_email)").alias("unq_att_noemail_source"),
        F.expr("count(DISTINCT utm_source) FILTER (WHERE _paid)").alias("unq_att_paid_source"),
        *[F.min(name).alias(name) for name in steps],
        F.min("user_email").alias("user_email"),
        F.sum("revenue").alias("total_rs_revenue"),
    )


def _accounts(users: DataFrame, prefix: str, key: str) -> DataFrame:
    return users.select(
        F.col(key).alias(f"{prefix}key"),
        F.col("_id").alias(f"{prefix}id"),
        F.col("created_at").alias(f"{prefix}created"),
        F.col("registration_domain").alias(f"{prefix}reg"),
        F.col("segment_user_profile_is_admin").alias(f"{prefix}admin"),
        F.col("segment_user_profile_is_pro").alias(f"{prefix}pro"),
    )


def identify(visitors: DataFrame, users: DataFrame, variant: str = "default") -> DataFrame:
    """Link each device row to its accounts and label its lifecycle.

    Cookie link: the device's own user id is an account id. E-mail link, for
    rows with a brand: the lead e-mail equals an account e-mail exactly, one
    output row per matching account, also where the device has a user id. The
    cookie account's fields come first; what it lacks is taken from the
    e-mail account. Most devices have neither, so both joins spread the rows
    without a key. A device whose first event follows its account's creation
    is dropped.

    `variant="term"` labels conversions only by whether an account exists
    and keeps user ids that have no account as prospects.
    """
    cookie = _accounts(users, "_c_", "_id")
    email = _accounts(users.where(F.col("email").isNotNull()), "_e_", "email")
    v = join_known(visitors, cookie, F.col("user_id"), "_c_key", spread="anonymous_id")
    lead_email = F.when(F.col("brand").isNotNull(), F.col("user_email"))
    v = join_known(v, email, lead_email, "_e_key", spread="anonymous_id")

    def either(field: str) -> Column:
        return F.coalesce(F.col(f"_c_{field}"), F.col(f"_e_{field}"))

    linked = v.select(
        *[c for c in MILESTONE_COLUMNS if c not in ("user_id", "first_user_id_at")],
        F.col("user_id").alias("_own_user_id"),
        F.coalesce(F.col("user_id"), F.col("_e_id")).alias("user_id"),
        either("created").alias("user_created_at"),
        either("reg").alias("registration_domain"),
        either("admin").alias("is_admin"),
        either("pro").alias("is_pro"),
        F.coalesce(F.col("first_user_id_at"), F.col("_e_created")).alias("first_user_id_at"),
        F.col("_e_id").alias("_email_account"),
    )
    created = F.col("user_created_at")
    if variant == "term":
        conversion = F.when(created.isNotNull(), F.lit("cookie_conversion")).otherwise(F.lit("no_conversion"))
        lifecycle = F.when(created.isNull(), F.lit(PROSPECT)).when(F.col("first_event_at") <= created, F.lit(POST))
    else:
        conversion = (
            F.when(F.col("_own_user_id").isNotNull(), F.lit("cookie"))
            .when(F.col("_email_account").isNotNull(), F.lit("email"))
            .otherwise(F.lit("none"))
        )
        lifecycle = F.when(F.col("user_id").isNull(), F.lit(PROSPECT)).when(F.col("first_event_at") <= created, F.lit(POST))
    return (
        linked.withColumn("user_conversion_type", conversion)
        .withColumn("user_type", lifecycle)
        .where(F.col("user_type").isNotNull())
        .drop("_own_user_id", "_email_account")
    )


def daily_touches(events: DataFrame) -> DataFrame:
    """The first credit-eligible event of each device and day, as the struct `_t`."""
    touch = F.struct(
        F.col("timestamp_utc").alias("attribution_at"), "id", "channel", "source", "utm_medium", "utm_source",
        "utm_campaign", "utm_term", F.col("url").alias("landing_page"),
    )
    return (
        events.where(F.col("is_non_email_source"))
        .select("anonymous_id", F.to_date("timestamp_utc").alias("_day"), touch.alias("_t"))
        .groupBy("anonymous_id", "_day")
        .agg(F.min("_t").alias("_t"))
    )


def first_touches(identity: DataFrame, events: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Attribute every identity row with a brand to its first eligible touch.

    A touch is a credit-eligible event of the same device (any brand). For
    new users it must be dated from the row's first event to the account's
    creation, both days included; for prospects every date counts, as their
    first event is only the first for that brand. The first touch is the
    least (time, event id). Rows without one are Organic at their first event.

    Each device's touches are first reduced to the earliest of each day, so
    the range join sees at most one candidate per device-day even for a
    device that produced a third of all events. `daily` is that reduction of
    `events` (see `daily_touches`), if it has been stored for several calls.
    """
    if daily is None:
        daily = daily_touches(events)
    visitors = identity.where(F.col("brand").isNotNull())
    bounded = F.col("user_type") == POST
    visitors = visitors.withColumns({
        "_lo": F.when(bounded, F.to_date("first_event_at")), "_hi": F.when(bounded, F.to_date("user_created_at")),
    })
    windows = visitors.select("anonymous_id", "_lo", "_hi").distinct()
    in_window = (
        (windows["anonymous_id"] == daily["anonymous_id"])
        & (windows["_lo"].isNull() | (daily["_day"] >= windows["_lo"]))
        & (windows["_hi"].isNull() | (daily["_day"] <= windows["_hi"]))
    )
    best = (
        windows.join(daily, in_window)
        .groupBy(windows["anonymous_id"], windows["_lo"], windows["_hi"])
        .agg(F.min("_t").alias("_t"))
        .withColumnsRenamed({"anonymous_id": "_ba", "_lo": "_blo", "_hi": "_bhi"})
    )
    joined = visitors.join(
        best,
        (visitors["anonymous_id"] == best["_ba"]) & visitors["_lo"].eqNullSafe(best["_blo"]) & visitors["_hi"].eqNullSafe(best["_bhi"]),
        "left",
    )
    found = F.col("_t").isNotNull()
    return joined.withColumns({
        "attribution_at": F.when(found, F.col("_t.attribution_at")).otherwise(F.col("first_event_at")),
        "channel": F.when(found, F.col("_t.channel")).otherwise(F.lit(ORGANIC)),
        "source": F.when(found, F.col("_t.source")).otherwise(F.lit(ORGANIC)),
        **{c: F.col(f"_t.{c}") for c in ("utm_medium", "utm_source", "utm_campaign", "utm_term", "landing_page")},
    }).drop("_t", "_ba", "_blo", "_bhi", "_lo", "_hi")


def backfill_missing_users(users: DataFrame, identity: DataFrame, settings: Settings = DEFAULT,
                           known: DataFrame | None = None) -> DataFrame:
    """Organic stand-in rows for recent accounts that no tracked device links to in this run.

    `known` (a `user_id` column) replaces this run's linked users with another
    list, such as the user ids of a previously published run, to reproduce
    the earlier behaviour that compared against the last run's output.
    """
    linked = identity.where(F.col("brand").isNotNull() & F.col("user_id").isNotNull()).select("user_id").distinct()
    if known is not None:
        linked = known.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    recent = users.where(F.col("created_at") >= F.lit(settings.tracking_start))
    missing = recent.join(linked, recent["_id"] == linked["user_id"], "left_anti")
    null_ts = F.lit(None).cast("timestamp")
    null_s = F.lit(None).cast("string")
    organic = F.lit(ORGANIC)
    return missing.select(
        F.lit(BACKFILL_DEVICE).alias("anonymous_id"),
        lookup(F.col("registration_domain"), settings.brand_by_registration).alias("brand"),
        F.col("_id").alias("user_id"),
        F.lit(1).cast("bigint").alias("unq_users"),
        F.col("created_at").alias("user_created_at"),
        F.col("email").alias("user_email"),
        "registration_domain",
        F.col("segment_user_profile_is_admin").alias("is_admin"),
        F.col("segment_user_profile_is_pro").alias("is_pro"),
        F.lit(0).cast("bigint").alias("unq_att_noemail_source"),
        F.lit(0).cast("bigint").alias("unq_att_paid_source"),
        *[null_ts.alias(m) for m in MILESTONES],
        F.lit(None).cast("decimal(38,9)").alias("total_rs_revenue"),
        F.lit("mongo_backfill").alias("user_conversion_type"),
        F.lit(POST).alias("user_type"),
        F.col("created_at").alias("attribution_at"),
        organic.alias("channel"), organic.alias("source"), organic.alias("utm_medium"), organic.alias("utm_source"),
        null_s.alias("utm_campaign"), null_s.alias("utm_term"), null_s.alias("landing_page"),
    )


def merge_devices(visitors: DataFrame) -> DataFrame:
    """One row per (brand, user); anonymous devices pass through unchanged.

    E is the user's device row with the earliest first event (NULL first,
    then least device id) and P the same among rows not attributed Organic.
    Account fields come from E; every other column is P's value when P
    exists and has one, else E's. Both choices are `min` aggregates over a
    struct led by the ordering keys, so a user with very many devices is
    reduced map-side rather than sorted in one task.
    """
    rest = [c for c in VISITOR_COLUMNS if c not in ACCOUNT_COLUMNS]
    order = [F.col("first_event_at").isNotNull().alias("_o0"), F.col("first_event_at").alias("_o1"),
             F.col("anonymous_id").alias("_o2")]
    rec = F.struct(*order, *[F.col(c) for c in VISITOR_COLUMNS if c not in ("brand", "user_id")])
    anonymous = visitors.where(F.col("user_id").isNull()).select(*VISITOR_COLUMNS)
    grouped = visitors.where(F.col("user_id").isNotNull()).groupBy("brand", "user_id").agg(
        F.min(rec).alias("_e"),
        F.min(F.when(~F.col("source").eqNullSafe(ORGANIC), rec)).alias("_p"),
    )
    merged = grouped.select(
        "brand", "user_id",
        *[F.col(f"_e.{c}").alias(c) for c in ACCOUNT_COLUMNS if c not in ("brand", "user_id")],
        *[
            (F.lit(1).cast("bigint") if c == "unq_users" else F.coalesce(F.col(f"_p.{c}"), F.col(f"_e.{c}"))).alias(c)
            for c in rest
        ],
    ).select(*VISITOR_COLUMNS)
    return merged.unionByName(anonymous)


def with_prospect_ltv(
    visitors: DataFrame, raw_ledger: DataFrame, settings: Settings = DEFAULT, legacy: bool = False
) -> DataFrame:
    """Add revenue within 7..90 days of attribution (both ends inclusive), lifetime revenue and first times.

    Lines match on (user id, brand) as text and count in every state,
    duplicates included, by their shipment creation date. A window is NULL
    while the account is younger than it (as of `settings.as_of`); rows
    without an account are never masked. `legacy=True` reproduces the old
    publication of the 60-day value under `ltv_day90`.
    """
    lines = raw_ledger.select(
        "user_id", "brand", F.col("shipment_created_at").alias("_day"), "price_cents",
        F.col("shipment_created_at_timestamp").alias("_ship"), F.col("transaction_timestamp_financial").alias("_tx"),
    )
    anchors = visitors.where(F.col("user_id").isNotNull() & F.col("brand").isNotNull()).select(
        "user_id", "brand", F.to_date("attribution_at").alias("_anchor")
    ).distinct()
    horizons = {f"ltv_day{n}": n for n in settings.prospect_horizons_days}
    sums = window_sums(
        anchors, lines, ["user_id", "brand"], "_anchor", "_day", "price_cents", horizons,
        unit="days", inclusive=True, extra={"first_shipment_at": F.col("_ship"), "first_transaction_at": F.col("_tx")},
        total="ltv_full",
    )
    out = visitors.withColumn("_anchor", F.to_date("attribution_at")).join(sums, ["user_id", "brand", "_anchor"], "left")
    money = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in [*horizons, "ltv_full"]}
    out = out.withColumns(money)
    if legacy:
        out = out.withColumn("ltv_day90", F.col("ltv_day60"))
    masks = {
        c: mask_before(F.col(c), F.col("user_created_at"), F.lit(settings.as_of - dt.timedelta(days=n)))
        for c, n in horizons.items()
    }
    return out.withColumns(masks).drop("_anchor")


# ---- compositions ---------------------------------------------------------------------------


# Stages of the prospects job that several later stages read.
SHARED_STAGES = ("web_events_unify", "visitor_identity", "device_merge")


class Stages(Mapping):
    """The stages of the prospects job by name, each built on first use.

    Several stages feed more than one later stage (events feed milestones
    and touches; identity feeds both sides of the touch join and the
    backfill; merged devices feed both sides of the LTV join). `materialize`
    (for example writing a staging table) is applied to those `shared` stages
    so each is computed once; without it the plans stay lazy. Asking for an
    early stage builds only what it needs.
    """

    def __init__(self, events: DataFrame, users: DataFrame, raw_ledger: DataFrame, settings: Settings = DEFAULT,
                 variant: str = "default", materialize=None, shared: Collection[str] = SHARED_STAGES):
        self._inputs = (events, users, raw_ledger)
        self.settings = settings
        self.variant = variant
        self._mat = materialize or (lambda df: df)
        self._shared = shared
        self._built: dict[str, DataFrame] = {}
        self.final = "prospect_attribution_term" if variant == "term" else "prospect_attribution"
        names = ["web_events_unify", "visitor_milestones", "visitor_identity", "first_touch"]
        if variant != "term":
            names.append("missing_user_backfill")
        self._names = [*names, "device_merge", "prospect_ltv", self.final]

    def _build(self, name: str) -> DataFrame:
        events, users, raw = self._inputs
        if name == "web_events_unify":
            return events
        if name == "visitor_milestones":
            return milestones(self["web_events_unify"])
        if name == "visitor_identity":
            return identify(self["visitor_milestones"], users, self.variant)
        if name == "first_touch":
            return first_touches(self["visitor_identity"], self["web_events_unify"])
        if name == "missing_user_backfill":
            return backfill_missing_users(users, self["visitor_identity"], self.settings)
        if name == "device_merge":
            rows = self["first_touch"].select(*VISITOR_COLUMNS)
            if self.variant != "term":
                rows = rows.unionByName(self["missing_user_backfill"].select(*VISITOR_COLUMNS))
            return merge_devices(rows)
        if name == "prospect_ltv":
            return with_prospect_ltv(self["device_merge"], raw, self.settings)
        if name == self.final:
            return self["prospect_ltv"].select(*PROSPECT_COLUMNS)
        raise KeyError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            df = self._build(name)
            self._built[name] = self._mat(df) if name in self._shared else df
        return self._built[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def attribute(events: DataFrame, users: DataFrame, raw_ledger: DataFrame, settings: Settings = DEFAULT,
              variant: str = "default", materialize=None, shared: Collection[str] = SHARED_STAGES) -> Stages:
    """Every stage of the prospects job, by stage name (see `Stages`)."""
    return Stages(events, users, raw_ledger, settings, variant, materialize, shared)


def stage_counts(stages: Mapping, order: list[str], no_user_stages: tuple[str, ...] = ("first_touch",)) -> DataFrame:
    """Rows and distinct users of each stage, in the given order."""
    parts = []
    for i, name in enumerate(order, start=1):
        df = stages[name]
        users = F.lit(None).cast("bigint") if name in no_user_stages else F.count_distinct("user_id")
        parts.append(df.agg(
            F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows_count"),
            users.alias("users"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("stage_order").cast("int"), "stage", "rows_count", "users").orderBy("stage_order")


# ---- jobs over a landing folder -------------------------------------------------------------


def _stages(spark, sf_dir: str, variant: str = "default", as_of: dt.datetime | None = None,
            shared: Collection[str] = SHARED_STAGES) -> dict[str, DataFrame]:
    from tideway.plans.events import unify_events
    from tideway.sources.tables import read_source

    from tideway.sources.sinks import stage_table

    settings = DEFAULT if as_of is None else Settings(as_of=as_of)
    events = unify_events(read_source(spark, sf_dir, "page_views"), read_source(spark, sf_dir, "track_events"), settings)
    return attribute(events, read_source(spark, sf_dir, "app_users"), read_source(spark, sf_dir, "ledger_lines"),
                     settings, variant, materialize=stage_table, shared=shared)


def visitor_milestones(spark, sf_dir: str) -> DataFrame:
    """Per device and brand: funnel milestones, linked ids, source counts, revenue."""
    return _stages(spark, sf_dir)["visitor_milestones"].select(*MILESTONE_COLUMNS)


def visitor_identity(spark, sf_dir: str) -> DataFrame:
    """Devices linked to accounts and labelled prospect or new user."""
    return _stages(spark, sf_dir)["visitor_identity"].select(*IDENTITY_COLUMNS)


def first_touch(spark, sf_dir: str) -> DataFrame:
    """First eligible marketing touch per attributed device row."""
    return _stages(spark, sf_dir)["first_touch"].select("anonymous_id", "brand", *TOUCH_COLUMNS)


def missing_user_backfill(spark, sf_dir: str) -> DataFrame:
    """Organic stand-ins for recent accounts that no device links to."""
    return _stages(spark, sf_dir)["missing_user_backfill"].select(
        "anonymous_id", "brand", "user_id", "user_created_at", "user_email", "registration_domain", "is_admin",
        "is_pro", "unq_users", "user_conversion_type", "user_type", "attribution_at", "channel", "source",
        "utm_medium", "utm_source",
    )


def device_merge(spark, sf_dir: str) -> DataFrame:
    """One attributed row per brand and user, anonymous devices passed through."""
    return _stages(spark, sf_dir)["device_merge"].select(
        "anonymous_id", "brand", "user_id", "unq_users", "user_created_at", "first_event_at", "attribution_at",
        "channel", "source", "utm_campaign", "landing_page",
    )


def prospect_ltv(spark, sf_dir: str) -> DataFrame:
    """Attributed rows with masked 7..90-day and lifetime revenue."""
    return _stages(spark, sf_dir)["prospect_ltv"].select(
        "anonymous_id", "brand", "user_id", "first_shipment_at", "first_transaction_at", *LTV_COLUMNS, "ltv_full"
    )


def prospect_attribution(spark, sf_dir: str) -> DataFrame:
    """The published prospects table."""
    return _stages(spark, sf_dir)["prospect_attribution"]


def prospect_attribution_term(spark, sf_dir: str) -> DataFrame:
    """The keyword-analysis variant of the prospects table."""
    return _stages(spark, sf_dir, "term")["prospect_attribution_term"]


def stage_audit(spark, sf_dir: str) -> DataFrame:
    """Rows and distinct users per attribution stage."""
    order = ["web_events_unify", "visitor_milestones", "visitor_identity", "first_touch", "missing_user_backfill",
             "device_merge", "prospect_attribution"]
    # all but the last are read by a later stage and by their own count
    return stage_counts(_stages(spark, sf_dir, shared=order[:-1]), order)
