"""License and personal-data scans against plain regular expressions; all texts and numbers are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tideway.llm import licenses, pii
from tideway.llm.text import let, prefixes

BITS = [
    "me@example.org", "a.b+c@x-y.co.uk", "@", ".", "4111 1111 1111 1111", "4111-1111-1111-1111", "5500005555555559", "10.0.0.1",
    "999.1.1.1", "1.2.3", "+1 (555) 123-4567", "+49 30 1234567", "+1", "12", " 7", "-", "call", "é", "\n", " ", " ", " ", "00000000000000",
    "Under the MIT License", "under the mit license", "Apache License, Version 2", "CC BY-NC", "cc_by_nc", "mit", "license", "version",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, hit: str) -> bool:
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "card":
        odd = sum(digits[::-1][::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::-1][1::2])
        return 12 <= len(digits) <= 19 and odd % 10 == 0
    return {"email": True, "ip": all(int(p) < 256 for p in hit.split(".")) if kind == "ip" else True, "phone": 9 <= len(digits) <= 15}[kind]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(9)
    texts = [None, "", *("".join(draw.choices(BITS, k=draw.randint(1, 25))) for _ in range(1500))]
    texts += [" ".join(draw.choices(BITS, k=draw.randint(150, 400))) for _ in range(20)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_base_kinds_of_personal_data(spark, corpus):
    folder, texts = corpus
    got = {r["doc_id"]: r for r in pii.personal_data(spark, folder).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PATTERNS.items())
                 for m in re.finditer(p, text or "") if _valid(kind, m[0])]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(f[3] == k for f in found) for k in PATTERNS]


def test_license_phrases(spark, corpus):
    folder, texts = corpus
    got = {r["doc_id"]: r for r in licenses.license_scan(spark, folder).collect()}
    for i, text in enumerate(texts):
        words = [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        found = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                 if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in found] or [None]
        labels = {label for _, label in found}
        row = got[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(found)), text
        assert (row["first_word"], row["last_word"]) == (min(starts), max(starts))
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(","))


def test_contained_detections_go(spark):
    texts = ["cc by nc sa and cc by nc and cc by", "gnu lesser general public license v3", "licensed under the mit license. mit license"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in frame.select("text", licenses.scan_licenses(frame["text"])["detections"].alias("d")).collect():
        spans = [(d["start"], d["end"], d["tier"]) for d in r["d"]]
        inside = lambda a, b: a[0] <= b[0] and a[1] >= b[1] and (a[2] < b[2] or (a[2] == b[2] and a[1] - a[0] > b[1] - b[0]))
        assert spans and not any(inside(a, b) for a in spans for b in spans)


def test_very_long_texts_take_time_in_proportion(spark):
    numbers = "\n".join(str(10 + i % 90) for i in range(300_000))
    frame = spark.createDataFrame([(numbers,), ("MIT License, cc by-nc; " * 40_000,), ("a@b.example.org " * 60_000,)], "text string")
    found = frame.select(
        F.size(pii.find_personal_data(frame["text"])).alias("pii"), F.size(licenses.scan_licenses(frame["text"])["places"]).alias("places")
    ).collect()
    assert [tuple(r) for r in found] == [(0, 0), (0, 40_000), (60_000, 0)]


def test_prefixes(spark):
    frame = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 63, 64, 65, 1000)], "v array<int>")
    for r in frame.select("v", let(frame["v"], lambda v: prefixes(v, F.lit(0), lambda a, b: a + b)).alias("p")).collect():
        assert r["p"] == [sum(r["v"][:i]) for i in range(len(r["v"]))]


def test_empty_table(spark, corpus):
    none = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    assert none.select(pii.find_personal_data(none["text"])).count() == none.select(licenses.scan_licenses(none["text"])).count() == 0
