"""Campaign history, order cohorts, channel paths and tracking gaps against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest

from tests.helpers import same_rows
from tideway.plans import finance, journeys, retention, spend
from tideway.plans.attribution import POST
from tideway.sources.tables import read_source


def test_campaign_history(spark, small):
    days = {tuple(r) for r in read_source(spark, small, "google_campaign_daily").select(
        "campaign_id", "segments_date", "customer_id", "customer_descriptive_name", "campaign_name", "campaign_budget_name",
        "metrics_cost_micros").collect()}
    expected = []
    for campaign, rows in groupby(sorted(days, key=lambda r: r[:2]), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(rows, key=lambda r: r[2:6])]
        for i, run in enumerate(runs):
            until = runs[i + 1][0][1] - dt.timedelta(days=1) if i + 1 < len(runs) else None
            expected.append((campaign, i + 1, *run[0][2:6], run[0][1], until, len(run), sum(r[6] for r in run) / 1e6))
    got = spend.campaign_history_job(spark, small).collect()
    assert same_rows(got, expected) and max(r["version"] for r in got) > 1


def _month(day: dt.date, more: int = 0) -> dt.date:
    return dt.date(day.year + (day.month - 1 + more) // 12, (day.month - 1 + more) % 12 + 1, 1)


def test_purchase_cohorts(spark, small):
    lines = {tuple(r) for r in read_source(spark, small, "ledger_lines").select(
        "internal_transaction_id", "brand", "user_id", "order_id", "transaction_date_financial", "order_line_item_price_cents", "user_is_pro").collect()}
    orders = defaultdict(list)
    for _, brand, user, order, day, cents, pro in lines:
        if pro is False and brand not in (None, "<NA>") and user not in (None, "<NA>"):
            orders[brand, user, order].append((day, cents))
    months = defaultdict(lambda: defaultdict(int))
    for (brand, user, _), rows in orders.items():
        if sum(c for _, c in rows) > 0:
            months[brand, user][_month(min(d for d, _ in rows))] += sum(c for _, c in rows)
    cohorts = defaultdict(list)
    for (brand, _), active in months.items():
        cohorts[brand, min(active)].append(active)
    last = max(m for active in months.values() for m in active)
    expected = []
    for (brand, first), users in cohorts.items():
        k = 0
        while _month(first, k) <= last:
            now = [u[_month(first, k)] for u in users if _month(first, k) in u]
            expected.append((brand, first, k, len(users), len(now), len(now) / len(users), sum(now) / 100))
            k += 1
    assert same_rows(retention.repeat_purchase_cohorts(spark, small).collect(), expected)


def test_channel_paths(spark):
    at = lambda day, hour: dt.datetime(2024, 6, day, hour)
    identity = spark.createDataFrame([
        ("A", "u1", "d1", at(3, 9), at(9, 12), POST), ("A", "u1", "d2", at(5, 9), at(9, 12), POST), ("A", "u2", "d3", at(1, 0), at(2, 0), POST),
        ("A", None, "d4", at(1, 0), None, "prospect"), (None, "u3", "d1", at(1, 0), at(9, 0), POST),
    ], "brand string, user_id string, anonymous_id string, first_event_at timestamp, user_created_at timestamp, user_type string")
    touches = [("d1", "e0", at(1, 9), "Display"), ("d1", "e1", at(3, 1), "Email"), ("d2", "e2", at(5, 2), "Email"), ("d1", "e3", at(5, 3), "Display"),
               ("d2", "e4", at(5, 4), "Email"), ("d1", "e5", at(9, 20), "Email"), ("d1", "e6", at(10, 1), "Display"), ("d4", "e7", at(1, 1), "Email")]
    events = spark.createDataFrame([(d, "pageview", i, t, c, True) for d, i, t, c in touches],
                                   "anonymous_id string, feed string, id string, timestamp_utc timestamp, channel string, is_non_email_source boolean")
    got = {r["path"]: tuple(r) for r in journeys.channel_paths(identity, events).collect()}
    assert got == {"Email > Display > Email": ("A", "Email > Display > Email", 1, 5.0, pytest.approx(6 + 11 / 24)), "Organic": ("A", "Organic", 1, 0.0, None)}


def test_tracking_gaps(spark):
    draw, start = random.Random(2), dt.date(2024, 5, 1)
    counts = {("A", e): [draw.randint(20, 40) if draw.random() > 0.1 else draw.randint(0, 8) for _ in range(60)] for e in ("x", "y")}
    counts["A", "x"][45:] = [0] * 15  # falls silent
    rows = [(b, e, dt.datetime.combine(start + dt.timedelta(days=d), dt.time(5))) for (b, e), ns in counts.items() for d, n in enumerate(ns) for _ in range(n)]
    expected = []
    for (brand, event), ns in counts.items():
        first = next(d for d, n in enumerate(ns) if n)
        for d in range(first + 28, 60):
            middle = sum(sorted(ns[d - 7 * k] for k in range(1, 5))[1:3]) / 2
            if middle >= 10 and ns[d] < 0.5 * middle:
                expected.append((brand, event, start + dt.timedelta(days=d), ns[d], middle))
    events = spark.createDataFrame([*rows, (None, "x", rows[0][2])], "brand string, event string, timestamp_utc timestamp")
    assert expected and same_rows(journeys.tracking_gaps(events).collect(), expected)


def test_metrics_by_estimated_delivery_equal_their_part_of_the_report(spark, tiny):
    alone = finance.finance_metrics_estimated_delivery(spark, tiny)
    report = finance.finance_report(spark, tiny).where("report_date_type = 'shipment_estimated_delivery_date'")
    assert same_rows(alone.collect(), report.select(alone.columns).collect())


def test_abandoned_checkouts_follow_late_events(spark, small, scratch):
    """Two runs of the stream, with the rows dealt so that later ones change what was listed, end at the plain answer."""
    from tideway.plans.events import unify_events
    from tideway.streaming.events import stream_abandoned_checkouts

    tracks, live = read_source(spark, small, "track_events"), f"{scratch}/live"
    read_source(spark, small, "app_users").write.parquet(f"{live}/app_users.parquet")
    tracks.where("event <> 'purchase' or event is null").coalesce(1).write.parquet(f"{live}/track_events.parquet")
    early = {r["event_id"] for r in stream_abandoned_checkouts(spark, live, f"{scratch}/state").collect()}
    tracks.where("event = 'purchase'").coalesce(1).write.mode("append").parquet(f"{live}/track_events.parquet")
    got = stream_abandoned_checkouts(spark, live, f"{scratch}/state").collect()

    events = unify_events(read_source(spark, small, "page_views").limit(0), tracks).collect()
    emails = {r["_id"]: r["email"] for r in read_source(spark, small, "app_users").collect()}
    day, newest, steps = dt.timedelta(days=1), max(e["timestamp_utc"] for e in events), defaultdict(list)
    for e in events:
        steps[e["anonymous_id"], e["brand"]].append(e)
    expected = []
    for e in events:
        t = e["timestamp_utc"]
        if e["event"] == "begin_checkout" and t <= newest - day and not any(
            t <= o["timestamp_utc"] <= t + day and (
                o["event"] == "purchase" or o["event"] == "begin_checkout" and (o["timestamp_utc"], o["id"]) > (t, e["id"]))
            for o in steps[e["anonymous_id"], e["brand"]]
        ):
            expected.append((e["id"], e["anonymous_id"], e["brand"], e["user_id"], emails.get(e["user_id"]), t))
    assert same_rows(got, expected) and expected
    assert early - {r["event_id"] for r in got}  # a late purchase has withdrawn rows


def test_unfinished_checkouts_at_the_edges(spark):
    t = dt.datetime(2024, 5, 1, 23, 0)
    rows = [
        ("a", "exact", None, "begin_checkout", t), ("b", "exact", None, "purchase", t + dt.timedelta(hours=24)),
        ("c", "late", "x", "begin_checkout", t), ("d", "late", "x", "purchase", t + dt.timedelta(hours=24, seconds=1)),
        ("e", "tie", "x", "begin_checkout", t), ("f", "tie", "x", "begin_checkout", t),
        ("g", "same", "x", "begin_checkout", t), ("h", "same", "x", "purchase", t),
        ("i", "other", "x", "begin_checkout", t), ("j", "other", "y", "purchase", t),
    ]
    events = spark.createDataFrame(rows, "id string, anonymous_id string, brand string, event string, timestamp_utc timestamp").selectExpr("*", "cast(null as string) user_id")
    assert {r["event_id"] for r in journeys.unfinished_checkouts(events).collect()} == {"c", "f", "i"}
