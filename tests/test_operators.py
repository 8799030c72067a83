"""Operators checked against brute-force versions on rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tideway.operators.components import label_components
from tideway.plans.events import approx_daily_visitors, approx_top_landing_pages, dedup_latest, page_domain, url_parts
from tideway.plans.identity import person_groups
from tideway.sources.tables import read_source


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # a long chain and a hub, the shapes that slow naive label propagation
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("hub", n) for n in nodes[:40]]
    all_nodes = sorted(set(nodes) | {a for e in edges for a in e})
    expected = _union_find(all_nodes, edges)
    nd = spark.createDataFrame([(n,) for n in all_nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["root"] for r in label_components(nd, ed).collect()}
    assert got == expected


def test_person_groups_follow_shared_emails(spark):
    # made-up traveler links for the test
    links = spark.createDataFrame(
        [("p1", "a@x", "A"), ("p2", "a@x", "A2"), ("p2", "b@x", "B"), ("p3", "b@x", "B"), ("p4", None, "D"),
         ("p5", "e@x", "E"), ("p5", "e@x", "E")],
        "dlink_pid string, traveler_email string, traveler_name string",
    )
    got = {r["dlink_pid"]: (r["group_id"], r["members"]) for r in person_groups(links).collect()}
    assert got == {"p1": ("p1", 3), "p2": ("p1", 3), "p3": ("p1", 3), "p4": ("p4", 1), "p5": ("p5", 1)}


def test_top_landing_pages_stay_within_one_percent(spark, small):
    pages = read_source(spark, small, "page_views")
    latest = dedup_latest(pages, read_source(spark, small, "track_events")).where("table_name = 'page_views'")
    views = latest.select("id", "loaded_at", F.trunc("timestamp", "month").alias("month")).join(url_parts(pages), ["id", "loaded_at"])
    exact = {}
    for r in views.where("brand is not null and url is not null").groupBy("brand", "month", "url").count().collect():
        exact.setdefault((r["brand"], r["month"]), {})[r["url"]] = r["count"]
    got = {}
    for r in approx_top_landing_pages(spark, small).collect():
        got.setdefault((r["brand"], r["month"]), {})[r["url"]] = r["views"]
    assert set(got) == set(exact)
    for group, counts in exact.items():
        slack = sum(counts.values()) / 100
        assert all(abs(n - counts[url]) <= slack for url, n in got[group].items())
        twentieth = sorted(counts.values(), reverse=True)[:20][-1]
        assert {url for url, n in counts.items() if n > twentieth + slack} <= set(got[group])


def test_daily_visitors_within_error(spark, small):
    est = {(r["brand"], r["day"]): r["visitors"] for r in approx_daily_visitors(spark, small).collect()}
    pages = read_source(spark, small, "page_views")
    from tideway.functions.text import lookup
    from tideway.config import BRAND_BY_DOMAIN

    exact = pages.groupBy(
        lookup(page_domain(F.col("context_page_url")), BRAND_BY_DOMAIN).alias("brand"), F.to_date("timestamp").alias("day")
    ).agg(F.count_distinct("anonymous_id").alias("n")).collect()
    for r in exact:
        e = est[(r["brand"], r["day"])]
        if r["n"] < 100:
            assert abs(e - r["n"]) <= 1
        else:
            assert abs(e - r["n"]) <= 0.05 * r["n"]


def test_dedup_is_idempotent(spark, small):
    pages, tracks = read_source(spark, small, "page_views"), read_source(spark, small, "track_events")
    once = dedup_latest(pages, tracks)
    again_pages = once.where("table_name = 'page_views'").select("id", "loaded_at", "anonymous_id", "user_id", "timestamp")
    again = dedup_latest(again_pages, tracks.limit(0))
    assert again.count() == once.where("table_name = 'page_views'").count()


def test_tag_folding_equals_nfkc_on_landed_tags(spark, small):
    import unicodedata

    from tideway.functions.text import fold

    tags = None
    for name in ("page_views", "track_events"):
        df = read_source(spark, small, name)
        for c in ("context_campaign_medium", "context_campaign_source", "context_campaign_name"):
            part = df.select(F.col(c).alias("t")).where(F.col("t").isNotNull())
            tags = part if tags is None else tags.unionByName(part)
    # the landed tags plus a few made-up ones in other widths and cases
    extra = spark.createDataFrame([("ＰａｉｄＦＢ",), ("Ｅｍａｉｌ　news",), ("CPC",)], "t string")
    rows = tags.unionByName(extra).distinct().select("t", fold(F.col("t")).alias("f")).collect()
    for r in rows:
        assert r["f"] == unicodedata.normalize("NFKC", r["t"]).lower(), r["t"]


def test_registrable_domain_under_suffix_rules(spark):
    from tideway.functions.urls import with_registrable_domain

    # a made-up excerpt in the public-suffix list's format
    rules = spark.createDataFrame([("uk",), ("co.uk",), ("ck",), ("*.ck",), ("!www.ck",), ("example",)], "rule string")
    hosts = spark.createDataFrame(
        [("shop.bagibis.example",), ("a.b.shop.co.uk",), ("co.uk",), ("x.y.ck",), ("www.ck",), ("foo.www.ck",),
         ("localhost",), ("svc.internal",), (None,)], "host string")
    got = {r["host"]: r["domain"] for r in with_registrable_domain(hosts, "host", "domain", rules).collect()}
    assert got == {
        "shop.bagibis.example": "bagibis.example", "a.b.shop.co.uk": "shop.co.uk", "co.uk": None,
        "x.y.ck": "x.y.ck", "www.ck": "www.ck", "foo.www.ck": "www.ck", "localhost": None,
        "svc.internal": "svc.internal", None: None,
    }
    default = {r["host"]: r["domain"] for r in with_registrable_domain(hosts, "host", "domain").collect()}
    assert default["shop.bagibis.example"] == "bagibis.example" and default["localhost"] is None
