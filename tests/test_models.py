"""Predictive jobs meet their quality bars on held-out rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tideway.plans import models
from tideway.plans.attribution import POST, PROSPECT, identify, milestones
from tideway.plans.events import unify_events
from tideway.plans.users import user_value
from tideway.sources.tables import read_source, schema_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


def test_signup_scores_are_probabilities_of_the_right_visitors(spark, medium):
    events = unify_events(read_source(spark, medium, "page_views"), read_source(spark, medium, "track_events"))
    ident = identify(milestones(events), read_source(spark, medium, "app_users"))
    label = (F.col("user_created_at") >= F.col("first_event_at")) & (
        F.col("user_created_at") <= F.col("first_event_at") + F.expr("interval 30 days"))
    labels = ident.where(F.col("user_type").isin(PROSPECT, POST)).groupBy("anonymous_id", "brand").agg(
        F.max(F.coalesce(label, F.lit(False)).cast("int")).alias("y"), F.min("first_event_at").alias("at")).collect()
    start, end = dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1)
    trained = [r["y"] for r in labels if r["at"] < start]
    asked = {(r["anonymous_id"], r["brand"]): r["y"] for r in labels if start <= r["at"] < end}
    scores = {(r["anonymous_id"], r["brand"]): r["score"] for r in models.signup_propensity(spark, medium).collect()}
    assert set(scores) == set(asked) and any(brand is None for _, brand in asked)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    mean = sum(trained) / len(trained)
    error = sum((scores[k] - y) ** 2 for k, y in asked.items()) / len(asked)
    assert error <= sum((mean - y) ** 2 for y in asked.values()) / len(asked) + 0.005


def test_signup_scores_go_through_the_events_once(spark):
    # made-up visits: a new device each day, every third of which gets an account a day later
    start, cut, read = dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 1), spark.sparkContext.accumulator(0)
    visits = [{"anonymous_id": f"d{i}", "brand": "Camp Otter", "timestamp_utc": start + dt.timedelta(days=i), "event": "pageview",
               "user_id": None if i % 3 else f"u{i}"} for i in range(60)]
    accounts = [{"_id": f"u{i}", "created_at": start + dt.timedelta(days=i + 1)} for i in range(0, 60, 3)]
    events = spark.createDataFrame(visits, "anonymous_id string, brand string, timestamp_utc timestamp, event string, user_id string, "
                                   "user_email string, session_id bigint, revenue decimal(38,9), channel string, utm_source string, "
                                   "paid_digital string, is_non_email_source boolean")

    def counted(event):
        read.add(1)
        return event

    scores = models.signup_scores(events.withColumn("event", F.udf(counted)("event")), spark.createDataFrame(accounts, schema_of("app_users")),
                                  cut, cut, dt.datetime(2024, 12, 1)).collect()
    assert {r["anonymous_id"] for r in scores} == {f"d{i}" for i in range(31, 60)}
    assert read.value == 60


def test_ltv_forecast_beats_the_30_day_value(spark, medium):
    pred = models.ltv_forecast(spark, medium)
    rows = pred.join(user_value(spark, medium).select("user_id", "year1_ltv", "day30_ltv"), "user_id").collect()
    squared = lambda guess: sum((r[guess] - r["year1_ltv"]) ** 2 for r in rows) ** 0.5
    assert squared("predicted_year1") <= 0.9 * squared("day30_ltv")


def test_ltv_forecast_adds_up_over_many_users(spark, medium):
    values = user_value(spark, medium)
    span = (dt.datetime(2019, 1, 1), dt.datetime(2023, 6, 30, 23, 59, 59))
    pred = models.first_year_forecast(values, read_source(spark, medium, "ledger_lines"), span, span)
    total = pred.join(values.select("user_id", "year1_ltv"), "user_id").agg(F.sum("predicted_year1"), F.sum("year1_ltv")).first()
    assert total[0] == pytest.approx(total[1], rel=0.03)


def test_ltv_forecast_is_no_worse_than_the_30_day_value(spark, medium):
    from tideway.plans.users import user_value

    pred = models.ltv_forecast(spark, medium)
    actual = user_value(spark, medium).select("user_id", "year1_ltv", "day30_ltv")
    rows = pred.join(actual, "user_id").collect()
    model_err = sum(abs(r["predicted_year1"] - r["year1_ltv"]) for r in rows)
    naive_err = sum(abs(r["day30_ltv"] - r["year1_ltv"]) for r in rows)
    assert model_err <= naive_err


def test_channel_credit_shares_sum_to_one(spark, small):
    rows = models.data_driven_attribution(spark, small).collect()
    assert rows
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9


def test_spend_forecast_covers_28_days(spark, small):
    df = models.spend_forecast(spark, small)
    per_series = df.groupBy("brand", "source").count().collect()
    assert per_series and all(r["count"] == 28 for r in per_series)


def test_spend_forecast_starts_after_the_last_day_of_any_series(spark):
    # made-up spend: one series spends 7 on Mondays (and has no brand), one ended eight weeks earlier
    monday = dt.date(2024, 1, 1)
    rows = [(None, "Google", monday + dt.timedelta(days=i), 7.0 if i % 7 == 0 else 1.0) for i in range(140)]
    rows += [("B", "Bing", monday + dt.timedelta(days=i), 100.0) for i in range(84)]
    frame = spark.createDataFrame(rows, "brand string, source string, spend_date date, spend double")
    got = {(r["source"], r["forecast_date"]): r["forecast_spend"] for r in models.forecast_spend(frame).collect()}
    days = [monday + dt.timedelta(days=140 + i) for i in range(28)]
    assert set(got) == {(s, d) for s in ("Google", "Bing") for d in days}
    for i, day in enumerate(days):
        assert got["Google", day] == pytest.approx(7.0 if i % 7 == 0 else 1.0)
        assert got["Bing", day] < 10


def test_a_device_with_two_accounts_makes_two_journeys(spark):
    # made-up touches of one device whose e-mail belongs to two accounts
    at = [dt.datetime(2024, 5, 1, hour, tzinfo=UTC) for hour in range(7)]
    events = spark.createDataFrame(
        [("d1", at[1], "e1", "Affiliate", True), ("d1", at[2], "e2", "Display", True)],
        "anonymous_id string, timestamp_utc timestamp, id string, channel string, is_non_email_source boolean",
    )
    visitors = spark.createDataFrame(
        [("d1", "B", POST, at[0], at[5]), ("d1", "B", POST, at[0], at[6])],
        "anonymous_id string, brand string, user_type string, first_event_at timestamp, user_created_at timestamp",
    )
    got = {(r["a"], r["b"]): r["count"] for r in models.journey_transitions(events, visitors).collect()}
    assert got == {("(start)", "Affiliate"): 2, ("Affiliate", "Display"): 2, ("Display", "(conversion)"): 2}


def test_journey_transitions_match_a_plain_walk(spark, small):
    events = unify_events(read_source(spark, small, "page_views"), read_source(spark, small, "track_events"))
    ident = identify(milestones(events), read_source(spark, small, "app_users"))
    got = {(r["a"], r["b"]): r["count"] for r in models.journey_transitions(events, ident).collect()}
    rows = ident.where(F.col("brand").isNotNull()).select(
        "anonymous_id", "brand", "user_type", "first_event_at", "user_created_at").distinct()
    touches = events.where("is_non_email_source").select("anonymous_id", "timestamp_utc", "id", "channel")
    joined = rows.join(touches, "anonymous_id").where(
        (F.col("timestamp_utc") >= F.col("first_event_at"))
        & (F.col("user_created_at").isNull() | (F.col("timestamp_utc") <= F.col("user_created_at")))
    ).toPandas()
    expected = {}
    for (_, _, kind, _), g in joined.groupby(["anonymous_id", "brand", "user_type", "user_created_at"], dropna=False):
        seq = ["(start)"] + list(g.sort_values(["timestamp_utc", "id"]).channel)
        seq.append("(conversion)" if kind == POST else "(null)")
        for a, b in zip(seq, seq[1:]):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected
