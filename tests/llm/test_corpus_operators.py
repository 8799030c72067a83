"""Corpus operators against plain Python on small rows; all texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideway.llm import (
    exact_dedup, licenses, masked_lm, mixing, near_duplicates, packing, pii, quality_classifier, quality_rules,
    repeated_passages,
)
from tideway.llm.text import let

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int, body string, hash int"
PASSAGE = " ".join(f"w{i}" for i in range(60))
BASE = " ".join(f"base{i}" for i in range(300))
TEXTS = [
    None, "", " \n\t ", "one", "two words", PASSAGE, f"intro {PASSAGE} end", f"{PASSAGE}  ", "a " * 300, "a b\nc", "a  b c",
    BASE, BASE.replace("base150", "other"), BASE.upper(), " ".join(f"long{i % 9000}" for i in range(30000)), "Æther ﬁn ΑΣ don't!",
    "mail me@example.org or call +1 (555) 123-4567", "card 4111 1111 1111 1111 host 10.0.0.1 not 999.1.1.1", "x" * 50_000,
    "account GB82 WEST 1234 5698 7654 32", "Under the MIT License; cc by-nc", "Apache License, Version 2.0", "\\|<>%$ *** ### !!!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, "x", i, "y", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "one", None, None, None, None, None, None, None)], SCHEMA).repartition(3)


def _words(text):
    return (text or "").encode().split()


def test_exact_copies(docs):
    clean = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(clean):
        assert got[i]["keep_id"] == clean.index(text)
        assert got[i]["group_size"] == clean.count(text) + (text == "one")
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({clean.index(t) for t in clean})


def test_text_statistics(docs):
    got = {r["doc_id"]: r["c"] for r in docs.select("doc_id", quality_rules.text_statistics(docs["text"]).alias("c")).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        assert got[i]["n_words"] == len(words)
        assert got[i]["word_chars"] == sum(map(len, words))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i]["n_repeat_words"] == len({k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)})


def test_outliers_go_and_regular_texts_stay(spark):
    rng = np.random.default_rng(0)
    words = [f"{'abcdefgh'[i % 8] * (2 + i % 6)}{i}" for i in range(500)]
    rows = [(i, " ".join(rng.choice(words, 80)), "en", "s", None, None, None, None, None) for i in range(400)]
    rows += [(400 + i, " ".join(w + "###" for w in rng.choice(words, 80)), "en", "s", None, None, None, None, None) for i in range(40)]
    kept = {r["doc_id"] for r in quality_rules.keep_regular(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(400))


def test_near_duplicates(docs):
    sets = []
    for text in TEXTS:
        w = [x.lower() for x in _words(text)]
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.link_similar(docs.where("doc_id is not null"), 3, 90).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_families_of_loosely_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEMBERS_AT_ONCE", 7)  # so that hot centres are split
    rng = np.random.default_rng(4)
    rows = []
    for family in range(6):
        words = [f"f{family}w{i}" for i in range(60)]
        for _ in range(50):  # every text changes some words of an earlier one: chains and strays arise
            words = [w if rng.random() > 0.02 else f"x{rng.integers(10**9)}" for w in (words if rng.random() < 0.7 else words[::-1])]
            rows.append((len(rows), " ".join(words)))
    grams = [{tuple(t.split()[i : i + 3]) for i in range(58)} for _, t in rows]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a, x in enumerate(grams):
        for b, y in enumerate(grams[:a]):
            if 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.link_similar(frame, 3, 80).collect()}
    assert got == {i: find(i) for i in range(len(rows))}
    assert 6 < len(set(got.values())) < 200


def test_block_keys_of_copies_are_combined_before_they_travel(spark):
    rows = [(3, "a b c d"), (1, "A  b c d"), (2, "a b c x"), (4, ""), (5, None)]
    signed = near_duplicates._signatures(spark.createDataFrame(rows, "id long, text string"), 3, 90)
    sets = near_duplicates._one_of_each_set(signed)
    assert sorted((r["id"], r["n"]) for r in sets.collect()) == [(1, 2), (2, 2)]
    plan = sets._jdf.queryExecution().sparkPlan().toString()
    assert "partial_min_by" in plan and "Join" not in plan


def test_main_component_does_not_depend_on_row_order(spark):
    rows = [(1, root, 2) for root in (5, 9, 7)] + [(1, 11, 1)]
    for order in (rows, rows[::-1], sorted(rows)):
        parts = spark.createDataFrame(order, "key long, root long, members long").coalesce(1)
        assert [tuple(r) for r in near_duplicates._main_parts(parts).collect()] == [(1, 9, 4)]


def test_repeated_passages(docs):
    words = {i: _words(t) for i, t in enumerate(TEXTS)}
    count = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs).collect()}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert got[i]["n_removed"] == len(gone)
        assert got[i]["kept_text"].encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.pack_documents(docs, path).collect()
    library = Tokenizer.from_file(path)
    got = {(r["doc_id"], r["piece"]): r for r in rows}
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part, row = ids[at : at + 4096], got[i, at // 4096]
            assert (row["start"], row["length"]) == (at, len(part))
            assert row["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096


def test_personal_data(docs):
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["f"]]
             for r in docs.select("doc_id", pii.find_personal_data(docs["text"]).alias("f")).collect()}
    at = {t: i for i, t in enumerate(TEXTS)}
    assert found[at["mail me@example.org or call +1 (555) 123-4567"]][:2] == [("email", 5, 19), ("phone", 28, 45)]
    assert found[at["card 4111 1111 1111 1111 host 10.0.0.1 not 999.1.1.1"]] == [("card", 5, 24), ("ip", 30, 38)]
    assert [k for k, _, _ in found[at["account GB82 WEST 1234 5698 7654 32"]]] == ["iban"]
    assert found[0] == found[1] == found[18] == []


def test_account_numbers_end_where_their_country_says(spark):
    # published sample account numbers, none of a real person
    accounts = [
        "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "SE45 5000 0000 0583 9825 7466",
        "PL61 1090 1014 0000 0712 1981 2874", "CZ65 0800 0000 1920 0014 5399", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947",
        "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "GB82WEST12345698765432",
    ]
    after = ["", " BIC", " EUR", " 2024", " 12", " EUR 2024", ", paid", " DE89 3704 0044 0532 0130 00"]
    frame = spark.createDataFrame([(a, b, f"to {a}{b}") for a in accounts for b in after], "account string, after string, text string")
    for r in frame.select("*", pii.find_personal_data(frame["text"]).alias("f")).collect():
        ends = [s["end"] for s in r["f"] if s["kind"] == "iban"]
        assert ends == [3 + len(r["account"]), *([len(r["text"])] if "DE89" in r["after"] else [])], r["text"]


def test_licenses(docs):
    scan = {r["doc_id"]: r["s"] for r in docs.select("doc_id", let(docs["text"], licenses.scan_licenses).alias("s")).collect()}
    at = {t: i for i, t in enumerate(TEXTS)}
    both = scan[at["Under the MIT License; cc by-nc"]]
    assert [(p["label"], p["word"]) for p in both["places"]] == [("mit", 0), ("cc-by-nc", 4)]
    assert {d["label"] for d in both["detections"]} == {"mit", "cc-by-nc"}
    assert [p["label"] for p in scan[at["Apache License, Version 2.0"]]["places"]] == ["apache-2"]
    assert not scan[0]["places"] and not scan[0]["detections"]


def test_licenses_named_without_common_words(spark):
    texts = {
        "Released under MPL 2.0": "mpl-2", "EPL-2.0": "epl-2", "BSD-3-Clause": "bsd-3-clause", "CDDL": "cddl", "EUPL 1.2": "eupl",
        "WTFPL": "wtfpl", "ODbL": "odbl", "FreeBSD": "bsd-2-clause", "in the public\ndomain": "public-domain", "nothing is said here": None,
        "sunset_cc_by_nc.jpg": "cc-by-nc", "_CC BY-NC_": "cc-by-nc",
    }
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: r["s"] for r in frame.select("text", licenses.scan_licenses(frame["text"]).alias("s")).collect()}
    assert {t: [d["label"] for d in s["detections"]] for t, s in got.items()} == {t: [x] if x else [] for t, x in texts.items()}
    assert [(p["label"], p["word"]) for p in got["sunset_cc_by_nc.jpg"]["places"]] == [("cc-by-nc", 1)]
    assert [(p["label"], p["word"]) for p in got["_CC BY-NC_"]["places"]] == [("cc-by-nc", 0)]


def test_every_further_license_rule_has_a_text(spark):
    with open(os.path.join(os.path.dirname(__file__), "license_texts.txt"), encoding="utf-8") as f:
        texts = [line.rstrip("\n").split(": ", 1) for line in f]
    frame = spark.createDataFrame(texts, "label string, text string")
    found = frame.select("*", F.array_distinct(licenses.scan_licenses(frame["text"])["detections"]["label"]).alias("found")).collect()
    assert [(r["text"], r["found"]) for r in found if r["found"] != [r["label"]]] == []
    lines = [(label, f" {re.sub('[^a-z0-9]+', ' ', text.lower())} ") for label, text in texts]
    rules = [*licenses.OTHER_NAMES, *licenses.OTHER_SENTENCES]
    said = lambda rule: any(rule[0] == label and re.search(f" (?:{licenses._spelled(rule[1])}) ", line) for label, line in lines)
    assert [rule for rule in rules if not said(rule)] == []


def test_poisson_copies(spark, docs):
    many = spark.range(20000).selectExpr("id as doc_id", "'t' as text", "if(id % 4 = 0, 'a', null) as source")
    rates = spark.createDataFrame([("a", 2.5), (None, 40.0)], "source string, rate double")
    drawn = mixing.replicate(many, rates).groupBy("source", "doc_id").count().groupBy("source").agg({"count": "sum"}).collect()
    total = {r[0]: r[1] for r in drawn}
    assert abs(total["a"] / 5000 - 2.5) < 0.1 and abs(total[None] / 15000 - 40) < 0.3
    assert set(docs.columns) < set(mixing.mix(docs).columns)


def test_classifier_on_held_out_rows(spark):
    rng = np.random.default_rng(1)
    good = lambda n: " ".join("".join(rng.choice(list("etaoin"), 5)) for _ in range(n))
    texts = [good(150) if i % 2 else good(100) + " " + "LOUD!! " * 50 for i in range(300)]
    frame = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    scores = {r[0]: r[1] for r in quality_classifier.score_documents(frame, quality_classifier.fit(frame, labels)).collect()}
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in held]) > 0.95
    assert scores[300] == pytest.approx(scores[301], abs=1e-5) and 0 <= scores[300] <= 1


def test_language_model_prefers_word_order_it_has_seen(spark):
    cycle = [f"t{i}" for i in range(40)]
    rows = [(i, " ".join(cycle[(i + k) % 40] for k in range(400))) for i in range(300)]
    rng = np.random.default_rng(2)
    frame = spark.createDataFrame([*rows, (900, None), (901, " ".join(rng.permutation(cycle * 10)))], "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r for r in masked_lm.score(frame, *masked_lm.fit(frame)).collect()}
    assert got[5]["mean_log_likelihood"] > got[901]["mean_log_likelihood"] + 0.5
    assert got[900]["log_likelihood"] == 0 and got[900]["mean_log_likelihood"] is None


def test_language_model_tells_words_of_one_entry_apart(spark):
    common = " ".join(f"c{i} c{i} c{i}" for i in range(masked_lm.FREQUENT)) + " "
    entry = lambda w: zlib.crc32(w.encode()) % (masked_lm.ENTRIES - masked_lm.FREQUENT)
    often = "known"
    once, never = [w for w in (f"made-up-{i}" for i in range(5000)) if entry(w) == entry(often)][:2]
    corpus = spark.createDataFrame([(i, common + often) for i in range(20)] + [(20, once)], "doc_id long, text string")
    frame = spark.createDataFrame([(0, often), (1, once), (2, never), (2, never), (3, f"{often} {often}")], "doc_id long, text string")
    rows = masked_lm.score(frame, *masked_lm.fit(corpus)).collect()
    got = {r["doc_id"]: r["log_likelihood"] for r in rows}
    assert len(rows) == 5 and {r["log_likelihood"] for r in rows if r["doc_id"] == 2} == {got[2]}
    share = lambda n: np.log(n + masked_lm.UNSEEN)
    assert got[0] - got[1] == pytest.approx(share(20) - share(1), abs=1e-4)
    assert got[1] - got[2] == pytest.approx(share(1) - share(0), abs=1e-4)


def test_empty_table(docs):
    none = docs.limit(0)
    assert exact_dedup.mark_copies(none).count() == 0
    assert quality_rules.keep_regular(none).count() == 0
    assert near_duplicates.link_similar(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)).count() == 0
    assert mixing.mix(none).count() == 0
    assert masked_lm.score(none, *masked_lm.fit(none)).count() == 0
