"""Predictive jobs: sign-up propensity, first-year value, channel credit and spend forecast.

Features are built with DataFrame aggregations; models are Spark ML
estimators, so training and scoring are distributed like every other job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.config import DEFAULT, Settings
from tideway.plans.attribution import POST, PROSPECT, identify, milestones
from tideway.plans.events import unify_events
from tideway.sources.sinks import stage_table, unstage
from tideway.sources.tables import read_source

UTC = dt.timezone.utc

EARLY_EVENTS = ("login", "sign_up", "generate_lead", "quick_quote", "pricing_page_quote", "start_shipping",
                "begin_checkout", "purchase", "pageview")

# What milestones and early behaviour read of an event.
SIGNUP_INPUT = ("anonymous_id", "brand", "timestamp_utc", "event", "user_id", "user_email", "session_id", "revenue", "channel",
                "utm_source", "paid_digital", "is_non_email_source")


def early_behaviour(events: DataFrame, visitors: DataFrame, hours: int = 24) -> DataFrame:
    """Per (device, brand): counts of each event kind and tagged visits within `hours` of its first event,
    and the channel of its first tagged visit in that window."""
    v = visitors.select("anonymous_id", "brand", "first_event_at")
    e = events.select("anonymous_id", "brand", "timestamp_utc", "event", "user_id", "channel", "is_non_email_source",
                      "session_id")
    j = e.join(v, ["anonymous_id", "brand"]).where(
        F.col("timestamp_utc") <= F.col("first_event_at") + F.make_dt_interval(F.lit(0), F.lit(hours))
    )
    aggs = [F.count(F.when(F.col("event") == k, 1)).alias(f"n_{k}") for k in EARLY_EVENTS]
    touch = F.struct("timestamp_utc", "channel")
    return j.groupBy("anonymous_id", "brand").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count(F.when(F.col("user_id").isNotNull(), 1)).alias("n_with_user"),
        F.count(F.when(F.col("is_non_email_source"), 1)).alias("n_tagged"),
        F.min(F.when(F.col("is_non_email_source"), touch)).alias("_touch"),
        *aggs,
    ).withColumn("early_channel", F.coalesce(F.col("_touch.channel"), F.lit("Organic"))).drop("_touch")


def _numeric(df: DataFrame, skip: tuple[str, ...]) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in skip and f.dataType.typeName() in ("long", "integer", "double")]


def signup_scores(events: DataFrame, users: DataFrame, train_before: dt.datetime, score_from: dt.datetime,
                  score_to: dt.datetime) -> DataFrame:
    """Probability that a device creates an account within 30 days, from its first 24 hours.

    Covers devices whose lifecycle is prospect or new user, also those
    without a brand. Trained (logistic regression) on those first seen before
    `train_before`; scores those first seen in [score_from, score_to).

    Events and milestones feed several steps, and each stage of the model goes
    through its input anew, so all three are staged and computed once.
    """
    no_brand = "(none)"  # so that rows without a brand meet in joins, too
    events = stage_table(events.withColumn("brand", F.coalesce("brand", F.lit(no_brand))).select(*SIGNUP_INPUT), "events")
    visits = stage_table(milestones(events), "milestones")
    ident = identify(visits, users).where(F.col("user_type").isin(PROSPECT, POST))
    label = (
        F.col("user_created_at").isNotNull()
        & (F.col("user_created_at") >= F.col("first_event_at"))
        & (F.col("user_created_at") <= F.col("first_event_at") + F.make_dt_interval(F.lit(30)))
    )
    labelled = ident.groupBy("anonymous_id", "brand").agg(
        F.max(label.cast("int")).cast("double").alias("label"), F.min("first_event_at").alias("first_event_at")
    )
    feats = early_behaviour(events, visits).join(visits.select("anonymous_id", "brand", "first_event_at"),
                                                 ["anonymous_id", "brand"])
    numeric = _numeric(feats, ())
    feats = stage_table(feats.join(labelled.drop("first_event_at"), ["anonymous_id", "brand"]), "features")
    unstage(events, visits)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("brand", "early_channel")]
    encoder = OneHotEncoder(inputCols=["brand_ix", "early_channel_ix"], outputCols=["brand_oh", "channel_oh"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, "brand_oh", "channel_oh"], outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label")
    train = feats.where(F.col("first_event_at") < F.lit(train_before))
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(train)
    scoring = feats.where((F.col("first_event_at") >= F.lit(score_from)) & (F.col("first_event_at") < F.lit(score_to)))
    scored = fitted.transform(scoring)
    return scored.select("anonymous_id", F.nullif("brand", F.lit(no_brand)).alias("brand"), vector_to_array("probability")[1].alias("score"))


def first_year_forecast(values: DataFrame, raw_ledger: DataFrame, train: tuple[dt.datetime, dt.datetime],
                        score: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Predicted first-year revenue of each user from their first 30 days.

    Gradient-boosted trees with squared loss learn the mean of the revenue
    still to come after day 30 (first-year value minus the 30-day value); the
    prediction adds it to the 30-day value. Means add up, so the sum over a
    campaign's users is the revenue to expect from them together.
    """
    base = values.where(F.col("brand").isNotNull())
    lines = raw_ledger.select("user_id", "brand", "shipment_created_at", "order_id", "price_cents")
    early = base.select("user_id", "brand", F.to_date("user_created_at").alias("_c")).join(lines, ["user_id", "brand"]).where(
        (F.col("shipment_created_at") >= F.col("_c")) & (F.col("shipment_created_at") < F.date_add("_c", 30))
    ).groupBy("user_id", "brand").agg(
        F.count_distinct("order_id").alias("orders30"),
        F.count(F.lit(1)).alias("lines30"),
        F.count(F.when(F.col("price_cents") < 0, 1)).alias("negative30"),
    )
    feats = base.join(early, ["user_id", "brand"], "left").fillna(0, ["orders30", "lines30", "negative30"])
    feats = feats.withColumns({
        "pro": F.coalesce(F.col("is_pro").cast("double"), F.lit(-1.0)),
        "vip": F.coalesce(F.col("is_vip").cast("double"), F.lit(-1.0)),
        "brand_key": F.col("brand"),
    })
    numeric = ["day7_ltv", "day30_ltv", "orders30", "lines30", "negative30", "pro", "vip"]
    indexer = StringIndexer(inputCol="brand_key", outputCol="brand_ix", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, "brand_ix"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="_rest", lossType="squared", maxIter=20, maxDepth=3,
                       stepSize=0.1, minInstancesPerNode=50, seed=7)
    created = F.col("user_created_at")
    training = feats.where((created >= F.lit(train[0])) & (created <= F.lit(train[1]))).withColumn(
        "_rest", F.col("year1_ltv") - F.col("day30_ltv")
    )
    fitted = Pipeline(stages=[indexer, assembler, gbt]).fit(training)
    scoring = feats.where((created >= F.lit(score[0])) & (created <= F.lit(score[1])))
    return fitted.transform(scoring).select(
        "user_id", "brand", (F.col("day30_ltv") + F.col("prediction")).alias("predicted_year1")
    )


def journey_transitions(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Counts of channel-to-channel steps over all journeys, with start and end states.

    A journey is a device-brand row's sequence of credit-eligible touches up
    to its account creation (or all touches for a prospect), ending in
    conversion for new users and in no conversion for prospects.
    """
    rows = visitors.where(F.col("brand").isNotNull()).select(
        "anonymous_id", "brand", "user_type", "first_event_at", "user_created_at"
    ).distinct()
    t = events.where(F.col("is_non_email_source")).select("anonymous_id", "timestamp_utc", "id", "channel")
    j = rows.join(t, "anonymous_id").where(
        (F.col("timestamp_utc") >= F.col("first_event_at"))
        & (F.col("user_created_at").isNull() | (F.col("timestamp_utc") <= F.col("user_created_at")))
    )
    # Order touches within (journey, day) only, so a device with a huge share
    # of all touches is split across many small sorts; days are then stitched
    # through each day's first and last touch, a sequence bounded by the
    # number of days. A device linked to two accounts has a journey to each.
    # The joined rows are staged, which joins them once and lets Spark split
    # the join of a device with very many touches.
    journey = ["anonymous_id", "brand", "user_type", "user_created_at"]
    j = stage_table(j.select(*journey, F.to_date("timestamp_utc").alias("_day"), "timestamp_utc", "id", "channel"), "journeys")
    in_day = Window.partitionBy(*journey, "_day").orderBy("timestamp_utc", "id")
    moves_in_day = j.withColumn("prev", F.lag("channel").over(in_day)).where(F.col("prev").isNotNull()).select(
        F.col("prev").alias("a"), F.col("channel").alias("b")
    )
    order = F.struct("timestamp_utc", "id", "channel")
    days = j.groupBy(*journey, "_day").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    by_day = Window.partitionBy(*journey).orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_last").over(by_day)).withColumn(
        "_next_first", F.lead("_first").over(by_day)
    )
    moves_across = days.where(F.col("_prev_last").isNotNull()).select(
        F.col("_prev_last.channel").alias("a"), F.col("_first.channel").alias("b")
    )
    starts = days.where(F.col("_prev_last").isNull()).select(F.lit("(start)").alias("a"), F.col("_first.channel").alias("b"))
    ends = days.where(F.col("_next_first").isNull()).select(
        F.col("_last.channel").alias("a"),
        F.when(F.col("user_type") == POST, F.lit("(conversion)")).otherwise(F.lit("(null)")).alias("b"),
    )
    moves = moves_in_day.unionByName(moves_across)
    return starts.unionByName(moves).unionByName(ends).groupBy("a", "b").count()


def markov_channel_credit(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Sign-up credit per channel from all touches of each journey (first-order Markov removal effects).

    Transition counts come from `journey_transitions`; the removal effect of
    each channel is computed on the channel-by-channel matrix, whose size is
    bounded by the number of channels, not by the data.
    """
    import numpy as np

    counts = journey_transitions(events, visitors).collect()
    conversions = sum(r["count"] for r in counts if r["b"] == "(conversion)")
    states = sorted({r["a"] for r in counts} | {r["b"] for r in counts})
    channels = [s for s in states if not s.startswith("(")]
    spark = events.sparkSession
    if not channels or conversions == 0:
        return spark.createDataFrame([], "channel string, conversions double, share double")
    idx = {s: i for i, s in enumerate(states)}
    p = np.zeros((len(states), len(states)))
    for r in counts:
        p[idx[r["a"]], idx[r["b"]]] += r["count"]
    for s in ("(conversion)", "(null)"):
        if s in idx:
            p[idx[s], :] = 0
            p[idx[s], idx[s]] = 1
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1e-12)

    def conversion_probability(removed: str | None) -> float:
        q = p.copy()
        if removed is not None:
            q[idx[removed], :] = 0
            if "(null)" in idx:
                q[idx[removed], idx["(null)"]] = 1
        v = np.zeros(len(states))
        for _ in range(500):
            v_new = q @ v
            if "(conversion)" in idx:
                v_new[idx["(conversion)"]] = 1.0
            if np.max(np.abs(v_new - v)) < 1e-12:
                break
            v = v_new
        return float(v[idx["(start)"]])

    base = conversion_probability(None)
    effects = {c: max(0.0, 1 - conversion_probability(c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values()) or 1.0
    data = [(c, conversions * e / total, e / total) for c, e in effects.items()]
    return spark.createDataFrame(data, "channel string, conversions double, share double")


def forecast_spend(spend: DataFrame, horizon_days: int = 28, half_life_days: int = 14) -> DataFrame:
    """Daily spend per brand and source for the `horizon_days` after the last date of any series.

    Each day is forecast as the mean of all days of its weekday since the
    series began, where a day counts half as much for every `half_life_days`
    of its age. Days without a row count as 0, so a series that has ended
    fades out. A NULL brand or source is a series of its own.
    """
    last = F.lit(spend.agg(F.max("spend_date")).first()[0]).cast("date")
    rows = spend.select("brand", "source", "spend_date", F.col("spend").cast("double").alias("spend"))
    begin = F.least(F.min("spend_date"), F.date_sub(last, 6))  # a week at least, so that each weekday has a value
    idle = rows.groupBy("brand", "source").agg(begin.alias("begin")).select(
        "brand", "source", F.explode(F.sequence("begin", last)).alias("spend_date"), F.lit(0.0).alias("spend")
    )
    daily = rows.unionByName(idle).groupBy("brand", "source", "spend_date").agg(F.sum("spend").alias("spend"))
    weight = F.pow(F.lit(0.5), F.date_diff(last, F.col("spend_date")) / half_life_days)
    profile = daily.groupBy("brand", "source", F.weekday("spend_date").alias("weekday")).agg(
        (F.sum(weight * F.col("spend")) / F.sum(weight)).alias("forecast_spend")
    )
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
    return profile.withColumn("forecast_date", ahead).where(F.weekday("forecast_date") == F.col("weekday")).select(
        "brand", "source", "forecast_date", "forecast_spend"
    )


# ---- jobs over a landing folder -------------------------------------------------------------


def _events(spark, sf_dir, settings: Settings = DEFAULT):
    return unify_events(read_source(spark, sf_dir, "page_views"), read_source(spark, sf_dir, "track_events"), settings)


def signup_propensity(spark, sf_dir: str) -> DataFrame:
    """Sign-up probability of devices first seen in November 2024."""
    return signup_scores(
        _events(spark, sf_dir), read_source(spark, sf_dir, "app_users"),
        dt.datetime(2024, 11, 1, tzinfo=UTC), dt.datetime(2024, 11, 1, tzinfo=UTC), dt.datetime(2024, 12, 1, tzinfo=UTC),
    )


def ltv_forecast(spark, sf_dir: str) -> DataFrame:
    """Predicted first-year revenue of users created in the second half of 2023."""
    from tideway.plans.users import user_value

    return first_year_forecast(
        user_value(spark, sf_dir), read_source(spark, sf_dir, "ledger_lines"),
        (dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2023, 6, 30, 23, 59, 59, 999999, tzinfo=UTC)),
        (dt.datetime(2023, 7, 1, tzinfo=UTC), dt.datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)),
    )


def data_driven_attribution(spark, sf_dir: str) -> DataFrame:
    """Sign-up credit per channel from whole journeys."""
    events = _events(spark, sf_dir)
    ident = identify(milestones(events), read_source(spark, sf_dir, "app_users"))
    return markov_channel_credit(events, ident)


def spend_forecast(spark, sf_dir: str) -> DataFrame:
    """28-day daily spend forecast per brand and source."""
    from tideway.plans.spend import ad_spend_daily

    return forecast_spend(ad_spend_daily(spark, sf_dir))
