"""Incremental and restartable jobs end where a full rebuild ends."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from tests.helpers import same_rows
from tideway.plans import finance, refresh
from tideway.plans.events import insert_new_events
from tideway.streaming.events import stream_abandoned_checkouts, stream_visitor_milestones, stream_web_events
from tideway.streaming.finance import stream_finance_daily
from tideway.streaming.spend import stream_spend_pacing


def test_merge_writes_only_its_own_batches(spark, scratch):
    schema = "table_name string, id string, loaded_at int, v string, batch_id string"
    first = spark.createDataFrame([("t", "a", 1, "x", "b0"), ("t", "d", 1, "d", "b0")], schema)
    later = spark.createDataFrame(
        [("t", "a", 5, "changed", "b1"), ("t", "b", 3, "old", "b1"), ("t", "b", 4, "new", "b1"), ("t", "b", 9, "later", "b2"),
         ("t", "c", 2, "c", "b2")], schema)
    path = f"{scratch}/events"
    insert_new_events(spark, path, first)
    kept = set(os.listdir(f"{path}/batch_id=b0"))
    expected = [("t", "a", 1, "x", "b0"), ("t", "b", 4, "new", "b1"), ("t", "c", 2, "c", "b2"), ("t", "d", 1, "d", "b0")]
    for again in (later, later, later.where("batch_id = 'b1'"), later.where("batch_id = 'b2'")):
        assert sorted(tuple(r) for r in insert_new_events(spark, path, again).collect()) == expected
    assert set(os.listdir(f"{path}/batch_id=b0")) == kept


def test_append_merge_keeps_the_first_version_that_counts(spark, tiny):
    from tideway.plans.events import event_append_merge
    from tideway.sources.tables import read_source

    split, best = dt.datetime(2024, 9, 1), {}
    for table in ("page_views", "track_events"):
        for r in read_source(spark, tiny, table).select("id", "loaded_at").collect():
            best.setdefault((table, r["id"]), []).append(r["loaded_at"])
    expected = {}
    for key, loads in best.items():
        history = [t for t in loads if t < split]
        day = min(t.date() for t in loads)
        expected[key] = max(history or [t for t in loads if t.date() == day])
    assert {(r["table_name"], r["id"]): r["loaded_at"] for r in event_append_merge(spark, tiny).collect()} == expected


def _split_landing(src: str, dest: str, name: str, parts: int) -> None:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_finance_stream_survives_a_restart(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    _split_landing(small, landing, "ledger_lines", 4)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    base = os.path.join(scratch, "stream")
    # first run sees half of the files, second run the rest
    folder = os.path.join(landing, "ledger_lines.parquet")
    files = sorted(os.listdir(folder))
    live = os.path.join(staged, "ledger_lines.parquet")
    os.makedirs(live)
    for f in files[:2]:
        shutil.copy(os.path.join(folder, f), live)
    stream_finance_daily(spark, staged, base)
    for f in files[2:]:
        shutil.copy(os.path.join(folder, f), live)
    got = stream_finance_daily(spark, staged, base).collect()
    expected = finance.finance_metrics_financial(spark, small).collect()
    assert same_rows(got, expected)


@pytest.mark.parametrize("stream, feeds, queries", [
    (stream_abandoned_checkouts, ["track_events"], 1),
    (stream_visitor_milestones, ["page_views", "track_events"], 1),
    (stream_finance_daily, ["ledger_lines"], 1),
    (stream_web_events, ["page_views", "track_events"], 1),
    (stream_spend_pacing, ["google_campaign_daily", "platform_spend_daily"], 2),
])
def test_files_that_wait_are_taken_in_one_batch(spark, tiny, scratch, stream, feeds, queries):
    landing, base = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    for name in feeds:
        _split_landing(tiny, landing, name, 3)
    os.symlink(os.path.join(tiny, "app_users.parquet"), os.path.join(landing, "app_users.parquet"))
    got = stream(spark, landing, base).collect()
    batches = [len(glob.glob(f"{done}/*")) for done in glob.glob(f"{base}/_checkpoint*/**/commits", recursive=True)]
    assert batches == [1] * queries
    assert same_rows(got, stream(spark, tiny).collect())


def test_daily_refresh_resumes_after_a_stop(spark, tiny, scratch):
    settings = refresh.Settings()
    key = refresh.run_key(tiny, settings.as_of)
    stopped = refresh.DailyRefresh(spark, tiny, os.path.join(scratch, "a"), settings, key)
    stopped.run(stop_after="web_events_unify")
    assert [n for n, _ in stopped.report()] == ["ledger_normalize", "partner_ledger", "web_events_unify"]
    resumed = refresh.DailyRefresh(spark, tiny, os.path.join(scratch, "a"), settings, key).run()
    straight = refresh.DailyRefresh(spark, tiny, os.path.join(scratch, "b"), settings, key).run()
    assert resumed == straight
    assert dict(straight)["finance_report"] == finance.finance_report(spark, tiny).count()
    from tideway.plans.events import web_events_unify

    assert dict(straight)["web_events_unify"] == web_events_unify(spark, tiny).count()


def test_daily_refresh_summarizes_devices_once(spark, tiny, scratch, monkeypatch):
    from tideway.plans import attribution

    summaries, real = [], attribution.milestones
    monkeypatch.setattr(attribution, "milestones", lambda events: summaries.append(1) or real(events))
    job = refresh.DailyRefresh(spark, tiny, scratch, refresh.Settings(), "monday")
    job.run(tables=("web_events_unify", "prospect_attribution", "term_funnel"))
    assert len(summaries) == 1
    for name in ("prospect_attribution", "prospect_attribution_term"):
        assert same_rows(job.table(name).collect(), getattr(attribution, name)(spark, tiny).collect())


def test_daily_refresh_computes_what_tables_share_once(spark, tiny, scratch, monkeypatch):
    from tideway.plans import attribution, shipments, spend, users

    calls = []
    for module, name in ((attribution, "daily_touches"), (spend, "google_spend"), (spend, "platform_spend"), (shipments, "home_locations")):
        monkeypatch.setattr(module, name, lambda *a, _name=name, _real=getattr(module, name): calls.append(_name) or _real(*a))
    job = refresh.DailyRefresh(spark, tiny, scratch, refresh.Settings(), "monday")
    job.run(tables=("web_events_unify", "ad_spend_daily", "prospect_attribution", "term_funnel", "user_home_city", "user_home_state",
                    "user_home_zip", "user_value"))
    assert sorted(calls) == ["daily_touches", "google_spend", "home_locations", "platform_spend"]
    monkeypatch.undo()
    for module, name in ((spend, "ad_spend_daily"), (shipments, "user_home_city"), (shipments, "user_home_state"), (shipments, "user_home_zip"),
                         (users, "user_value")):
        alone = getattr(module, name)(spark, tiny)
        assert same_rows(job.table(name).select(*alone.columns).collect(), alone.collect())


def test_publishing_counts_the_rows_it_writes(spark, scratch):
    from tideway.sources.sinks import publish

    rows = spark.range(10).selectExpr("id", "nullif(id % 3, 0) as part")
    none = rows.where("id < 0").join(rows.groupBy("part").count(), "part")
    assert [publish(rows, f"{scratch}/a", "monday"), publish(rows, f"{scratch}/b", "monday", ["part"])] == [10, 10]
    assert [publish(none, f"{scratch}/c", "monday"), publish(none, f"{scratch}/d", "monday", ["part"])] == [0, 0]


def test_two_feed_streams_go_on_with_new_files(spark, tiny, scratch):
    from tideway.plans.attribution import visitor_milestones
    from tideway.plans.spend import all_spend
    from tideway.sources.tables import read_source
    from tideway.streaming import events, spend

    names = ["page_views", "track_events", *spend.FEEDS]
    landing, live = os.path.join(scratch, "landing"), os.path.join(scratch, "live")
    for name in names:
        _split_landing(tiny, landing, name, 2)
        os.makedirs(os.path.join(live, f"{name}.parquet"))
    for part in (0, 1):  # both feeds get new files before the second run
        for name in names:
            shutil.copy(os.path.join(landing, f"{name}.parquet", f"part-{part:03d}.parquet"), os.path.join(live, f"{name}.parquet"))
        visits = events.stream_visitor_milestones(spark, live, f"{scratch}/visits")
        paced = spend.stream_spend_pacing(spark, live, f"{scratch}/spend")
    assert same_rows(visits.collect(), visitor_milestones(spark, tiny).select(*events.STREAM_MILESTONE_COLUMNS).collect())
    assert same_rows(paced.collect(), spend.pacing(all_spend(*(read_source(spark, tiny, f) for f in spend.FEEDS))).select(paced.columns).collect())


def test_devices_are_refreshed_from_the_log_and_not_from_the_source(spark, tiny, scratch):
    from tideway.plans.attribution import milestones, visitor_milestones
    from tideway.streaming import events

    landing, away = os.path.join(scratch, "landing"), os.path.join(scratch, "away")
    os.makedirs(landing)
    for name in ("page_views", "track_events"):
        shutil.copy(os.path.join(tiny, f"{name}.parquet"), landing)
    summaries, log = events.DeviceTable(spark, f"{scratch}/milestones", milestones), events.EventLog(spark, f"{scratch}/events")

    def refresh_alone(batch) -> None:
        os.rename(landing, away)
        try:
            summaries.follow(log, batch)
        finally:
            os.rename(away, landing)

    events.stream_events(spark, landing, scratch, after=refresh_alone)
    got = summaries.read().where("first_event_at is not null").select(*events.STREAM_MILESTONE_COLUMNS)
    assert same_rows(got.collect(), visitor_milestones(spark, tiny).select(*events.STREAM_MILESTONE_COLUMNS).collect())


def test_a_moved_event_leaves_its_earlier_device(spark, scratch):
    from tideway.sources.tables import schema_of

    landing, schema = os.path.join(scratch, "landing"), "id string, anonymous_id string, event string, context_page_url string, timestamp timestamp, loaded_at timestamp"
    spark.createDataFrame([], schema_of("page_views")).write.parquet(f"{landing}/page_views.parquet")
    day = lambda n: dt.datetime(2024, 5, n)
    batches = [  # made up for this test: id, device, event, day, load day
        ([("e1", "a", "login", 1, 1), ("e2", "b", "login", 2, 2), ("e4", None, "login", 2, 2)], {"a": day(1), "b": day(2)}),
        ([("e1", "b", "login", 1, 3)], {"b": day(1)}),
        ([("e2", "b", None, 2, 4)], {"b": day(1)}),  # without a name it belongs to no feed
        ([("e3", "a", "login", 5, 5), ("e2", None, "login", 2, 6)], {"a": day(5), "b": day(1)}),
    ]
    for rows, expected in batches:
        landed = [(i, device, event, "https://www.shop.example/", day(at), day(loaded)) for i, device, event, at, loaded in rows]
        spark.createDataFrame(landed, schema).write.mode("append").parquet(f"{landing}/track_events.parquet")
        got = stream_visitor_milestones(spark, landing, f"{scratch}/stream")
        assert {r["anonymous_id"]: r["first_event_at"] for r in got.collect()} == expected


def test_event_stream_survives_a_restart(spark, small, scratch):
    from tideway.plans.events import unify_events
    from tideway.sources.tables import read_source
    from tideway.streaming.events import STREAM_EVENT_COLUMNS, stream_web_events

    landing = os.path.join(scratch, "landing")
    live_root = os.path.join(scratch, "live")
    for name in ("page_views", "track_events"):
        _split_landing(small, landing, name, 3)
        os.makedirs(os.path.join(live_root, f"{name}.parquet"))
    base = os.path.join(scratch, "stream")
    for upto in (1, 3):
        for name in ("page_views", "track_events"):
            src = os.path.join(landing, f"{name}.parquet")
            for f in sorted(os.listdir(src))[:upto]:
                dst = os.path.join(live_root, f"{name}.parquet", f)
                if not os.path.exists(dst):
                    shutil.copy(os.path.join(src, f), dst)
        got = stream_web_events(spark, live_root, base)
    expected = unify_events(read_source(spark, small, "page_views"), read_source(spark, small, "track_events"),
                            extra=("loaded_at",)).select(*STREAM_EVENT_COLUMNS)
    assert same_rows(got.collect(), expected.collect())


def test_adhoc_tables_publish_alongside_the_daily_set(spark, tiny, scratch):
    from tideway.plans.travelers import traveler_value_by_partner

    settings = refresh.Settings()
    job = refresh.DailyRefresh(spark, tiny, os.path.join(scratch, "c"), settings, "adhoc")
    done = dict(job.run(tables=refresh.ADHOC))
    assert set(done) == set(refresh.ADHOC)
    assert done["traveler_value_by_partner"] == traveler_value_by_partner(spark, tiny).count()
    job.refresh_recent_events(10)
    assert job.table("web_events_unify").count() >= 0


def test_daily_refresh_sees_rows_that_landed_since_the_last_run(spark, tiny, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "published")
    names = [n for n in os.listdir(tiny) if n.endswith(".parquet")]
    os.makedirs(landing)
    for name in names:
        os.symlink(os.path.join(tiny, name), os.path.join(landing, name))
    part = os.path.join(landing, "v5_shipments.parquet")
    os.unlink(part)
    whole = spark.read.parquet(os.path.join(tiny, "v5_shipments.parquet"))
    whole.where("created_at < '2022-01-01'").write.parquet(part)
    first = {r[0]: r[1] for r in refresh.daily_refresh(spark, landing, out).collect()}
    whole.where("created_at >= '2022-01-01' or created_at is null").write.mode("append").parquet(part)
    spark.catalog.refreshByPath(part)
    second = {r[0]: r[1] for r in refresh.daily_refresh(spark, landing, out).collect()}
    fresh = {r[0]: r[1] for r in refresh.daily_refresh(spark, tiny, os.path.join(scratch, "fresh")).collect()}
    assert second == fresh
    assert first["user_home_city"] < second["user_home_city"]


def test_partitioned_tables_are_written_in_few_files(spark, scratch):
    from tideway.sources.sinks import publish, read_published

    rows = spark.range(0, 6000, numPartitions=12).selectExpr("id", "id % 3 as month")
    publish(rows, f"{scratch}/table", "monday", partition_by=["month"])
    table = read_published(spark, f"{scratch}/table")
    assert table.count() == 6000
    assert len(table.inputFiles()) == 3


def test_readers_see_the_newest_complete_data(spark, scratch):
    from tideway.sources.sinks import publish, read_published

    table = f"{scratch}/table"
    assert read_published(spark, table) is None
    publish(spark.range(3), table, "monday")
    publish(spark.range(5), table, "tuesday")
    unfinished = f"{table}/wednesday/half"
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert read_published(spark, table).count() == 5
    assert read_published(spark, table, "monday").count() == 3
    assert read_published(spark, table, "wednesday") is None


def test_a_view_follows_the_published_table(spark, tiny, scratch):
    for run in ("monday", "tuesday"):
        job = refresh.DailyRefresh(spark, tiny, scratch, refresh.Settings(), run, database="default")
        job.publish("ledger_normalize", spark.createDataFrame([(run, dt.date(2024, 5, 1))], "day string, financial_month date"))
        assert [r["day"] for r in spark.table("default.ledger_normalize").collect()] == [run]
    spark.sql("DROP VIEW default.ledger_normalize")
