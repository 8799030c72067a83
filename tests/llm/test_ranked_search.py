"""Ranked search against scoring every document; all texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tideway.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(items, docs, top):
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    total, words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if c[t])
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Éa", "ÉA", "x_y", "don't", "ΑΣ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(0, 80)))) for i in range(600)]
    docs += [(600 + i, "w1 W2, w3") for i in range(40)] + [(700, None), (701, ""), (702, "w5 " * 20000), (703, "?!")]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(30)] + [(30, "w1 w1 w2"), (31, None), (32, "unheard of"), (33, "w3")]
    frame = lambda rows, key: spark.createDataFrame([(*r, "x", 1) for r in rows], f"{key} long, text string, item string, score int")
    return items, docs, frame(items, "item_id"), frame(docs, "doc_id").repartition(3)


@pytest.mark.parametrize("top", [20, 1])
def test_best_documents(tables, top):
    items, docs, item_rows, doc_rows = tables
    assert sorted(tuple(r) for r in ranked_search.search(item_rows, doc_rows, top).collect()) == _plain(items, docs, top)


def test_small_shards_and_blocks_change_nothing(tables, monkeypatch):
    items, docs, _, _ = tables
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 13)
    monkeypatch.setattr(ranked_search, "_FIRST_READ", 2)
    assert sorted(tuple(r) for r in ranked_search.search(*tables[2:]).collect()) == _plain(items, docs, 20)


def test_reads_stop_before_the_end_of_long_lists():
    number = {b"rare": 0, b"common": 1}
    texts = ["rare common"] + ["common " * (1 + i % 3) for i in range(5000)]
    lists = ranked_search.ImpactLists(texts, number, ranked_search.np.array([9000, 1]), len(texts), 10000)
    assert lists.best([(0, 1), (1, 1)], 1, 1)[0].tolist() == [0]


def test_empty_tables(tables):
    _, _, items, docs = tables
    assert ranked_search.search(items.limit(0), docs).count() == 0
    assert ranked_search.search(items, docs.limit(0)).count() == 0
