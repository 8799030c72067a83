"""Repeated passages: remove every word inside a window of words that also occurs somewhere else.

Windows are not shuffled one by one. In each window of `window` words the
smallest hash of `GRAM` consecutive words, leftmost if tied, is its minimiser.
Equal windows have equal minimisers, and neighbouring windows mostly share
theirs, so a run of them travels as one packed string ("super-k-mer") to the
bucket of its minimiser. Equal strings are combined before they travel. Inside
a bucket the windows are sorted and counted; a bucket that only one string
reached has nothing to count, since the windows of one string all differ.

Words are parted by ASCII white space and compared unchanged; windows are
compared by 128-bit fingerprints and judged on the input, not on what is left.
A NULL text has no words. Texts shorter than a window stay whole. Rows that
repeat both id and text count as two places. An empty table gives an empty one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.text import read_documents
from tideway.sources.sinks import stage_table

WINDOW = 35
GRAM = 5
_MIX = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 1, 2**64) for i in range(GRAM)], np.uint64)


def _running_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, in log2(width) passes."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def super_kmers(words: list[bytes], window: int) -> Iterator[tuple[int, int, bytes]]:
    """(first window, minimiser, packed words) of each run of windows that share a minimiser."""
    n = len(words)
    if n < window:
        return
    hashes = np.fromiter(map(crc32, words), np.uint64, n)
    grams = sum(hashes[i : n - GRAM + 1 + i] * _MIX[i] for i in range(GRAM))
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    chosen = (_running_min(ranked, window - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    keys = grams[chosen[starts]].astype(np.int64).tolist()
    starts = starts.tolist()
    for first, after, key in zip(starts, [*starts[1:], n - window + 1], keys):
        yield first, key, b" ".join(words[first : after + window - 1])


def _key(packed: bytes) -> bytes:
    return blake2b(packed, digest_size=16).digest()


def _strings(texts: DataFrame, window: int) -> DataFrame:
    """(minimiser, key, packed, n): the packed strings, those of 500 texts at a time combined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = Counter(
                    (m, packed) for text in batch.column(0).slice(at, 500).to_pylist()
                    for _, m, packed in super_kmers((text or "").encode().split(), window)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([m for m, _ in found], pa.int64()), pa.array([_key(p) for _, p in found], pa.binary()),
                        pa.array([p for _, p in found], pa.string()), pa.array(list(found.values()), pa.int64()),
                    ],
                    names=["minimiser", "key", "packed", "n"],
                )

    return texts.mapInArrow(run, "minimiser long, key binary, packed string, n long")


def _repeats(strings: DataFrame, window: int) -> DataFrame:
    """(key, offsets): which windows of a packed string occur twice or more in the corpus."""
    bucket = strings.repartition("minimiser").groupBy("minimiser", "key", "packed").agg(F.sum("n").alias("n"))
    shared = bucket.withColumn("all", F.sum("n").over(Window.partitionBy("minimiser"))).where("all > 1")
    tokens = shared.select("minimiser", "key", "n", F.split("packed", " ").alias("words"))

    def prints(i: Column) -> Column:
        part = F.slice("words", i + 1, window)
        return F.struct(i.alias("offset"), F.xxhash64(part).alias("a"), F.xxhash64(F.lit(1), part).alias("b"))

    windows = tokens.select(
        "minimiser", "key", "n", F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - window), prints)).alias("w")
    ).select("minimiser", "key", "n", "w.*")
    places = F.sum("n").over(Window.partitionBy("minimiser", "a", "b"))
    twice = windows.withColumn("places", places).where("places > 1")
    return twice.groupBy("minimiser", "key").agg(F.collect_list("offset").alias("offsets")).drop("minimiser")


def _places(texts: DataFrame, window: int) -> DataFrame:
    """(id, print, first, key): where each packed string starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows, firsts, keys = [], [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    for first, _, packed in super_kmers((text or "").encode().split(), window):
                        rows.append(row)
                        firsts.append(first)
                        keys.append(_key(packed))
                at = pa.array(rows, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at), pa.array(firsts, pa.int32()), pa.array(keys, pa.binary())],
                    names=["id", "print", "first", "key"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, print long, first int, key binary")


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """Texts without the words that the windows starting at `starts` cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text or "").encode().split()
                left = words
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: id, `n_words`, `n_removed`, and `kept_text`, the words that stay joined by one space."""
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("print"), docs[text_col].alias("text"))
    repeats = stage_table(_repeats(_strings(texts.select("text"), window), window), "repeated-windows")
    starts = F.transform("offsets", lambda i: i + F.col("first"))
    marked = _places(texts, window).join(repeats, "key").groupBy("id", "print").agg(
        F.array_distinct(F.flatten(F.collect_list(starts))).alias("starts")
    )
    marked = marked.select(F.col("id").alias("marked_id"), F.col("print").alias("marked_print"), "starts")
    same = F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("print") == F.col("marked_print"))
    joined = texts.join(marked, same, "left").select("id", "text", "starts")
    return _cut(joined, window).withColumnRenamed("id", id_col)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat a passage of the corpus, and a digest of what is left."""
    cut = remove_repeats(read_documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
