"""SentencePiece encoding and decoding against the library itself; all texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tideway.llm import pieces

ODD = [
    None, "", " ", "▁", "a  b ", "<s> </s> <0x41>", "tabs\t\tand\n\nlines", "\x00\x7f", "Æther ﬁn ΑΣ don't!", "漢字テスト 😀 é é",
    "x" * 5000, " " * 5000 + "end", "=-=" * 2000, "the the the",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def coder(path):
    with open(path, "rb") as f:
        return pieces.PieceModel(f.read())


def test_ids_of_random_texts(coder, library):
    draw = random.Random(5)
    letters = "aabcdethe  \n\t▁<>0x41é漢字テスト😀́ﬁ=-_/"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(3000)]
    texts += [f"{before}{' ' * n}{after}" for n in range(70) for before in ("", "a") for after in ("", "the x")]
    assert [ids.tolist() for ids in coder.encode(texts)] == library.encode(texts)


def test_any_ids_decode_as_in_the_library(coder, library):
    draw = random.Random(6)
    for _ in range(3000):
        ids = [draw.randrange(draw.choice([300, 32000])) for _ in range(draw.randint(0, 8))]
        assert coder.decode(ids) == library.decode(ids)


def test_round_trip_of_a_table(spark, path, library):
    rows = [(i, t, "other", 1) for i, t in enumerate(ODD)] + [(3, "the the", "copy", 2), (None, "no id", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, key int").repartition(3)
    got = pieces.decode_ids(pieces.encode_texts(docs, path), path).collect()
    expected = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _, _ in rows]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))
    assert pieces.encode_texts(docs.limit(0), path).count() == 0
