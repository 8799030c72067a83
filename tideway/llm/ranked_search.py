"""Ranked lexical search without random access (the NRA algorithm) over impact-sorted lists.

Documents are searched where they lie. A task turns its documents, a shard at a
time, into one list for each query term: (document, impact), highest impact
first. For each item it reads the lists in step from the top and keeps a lower
and an upper score bound for every document: what it has read of it, and what
its unread terms could still add at the lists' present depth. It stops once
every document that can reach the best `top` has a closed interval, so
membership, ties and scores are final. The best scores found so far carry over
to the task's next shard, and only `top` rows for each item leave a task.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case. Items are searched in blocks, so the driver and the tasks hold
a bounded number of them. Rows of one item id are one item with the terms of
all its different texts. A NULL or empty text has no terms: such a document
is never found, such an item finds nothing. Documents that repeat an id rank
one by one; those without an id count, but don't rank. An empty table on
either side gives an empty one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.text import read_documents

TOP = 20
ITEMS_AT_ONCE = 1000
ITEM_CHARS_AT_ONCE = 1_000_000
_SHARD_ROWS, _SHARD_CHARS = 8192, 1 << 25
_FIRST_READ = 64  # rows read of each list in the first step; every further step reads four times as many
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
_DOCUMENTS, _WORDS = -1, -2  # rows of the counts that are no term's


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Numbered items with their terms, at most a block at a time."""
    block, chars = [], 0
    for number, row in enumerate(items.toLocalIterator()):
        if block and (len(block) == ITEMS_AT_ONCE or chars + len(row["text"]) > ITEM_CHARS_AT_ONCE):
            yield block
            block, chars = [], 0
        block.append((row["item_id"], Counter(terms_of(row["text"]))))
        chars += len(row["text"])
    if block:
        yield block


def _counts(docs: DataFrame, number: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each numbered term, documents with any term, and terms of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = terms_of(text)
                held[_DOCUMENTS] += bool(words)
                held[_WORDS] += len(words)
                held.update(number[w] for w in number.keys() & set(words))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int32()), pa.array(held.values(), pa.int64())], names=["term", "n"])

    parts = docs.select("text").mapInArrow(run, "term int, n long")
    return {r[0]: r[1] for r in parts.groupBy("term").agg(F.sum("n")).collect()}  # at most one row for each query term


class ImpactLists:
    """The documents of a shard that hold each term, highest impact first."""

    def __init__(self, texts: list[str | None], number: dict[bytes, int], weights: np.ndarray, documents: int, words: int):
        found, lengths = [], []
        for doc, text in enumerate(texts):
            terms = terms_of(text)
            lengths.append(len(terms))
            known = [t for t in map(number.get, terms) if t is not None]
            found.append(np.array(known, np.int64) * len(texts) + doc)
        posts, tf = np.unique(np.concatenate(found), return_counts=True)
        term, doc = np.divmod(posts, len(texts))
        m = 75 + 25 * np.array(lengths, np.int64) * documents // words
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
        order = np.lexsort((-impact, term))
        self.size = len(texts)
        self._doc, self._impact = doc[order], impact[order]
        self._starts = np.searchsorted(term, np.arange(len(weights) + 1))

    def best(self, terms: list[tuple[int, int]], top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of all that can be among the `top` best with a score of at least `floor`.

        `terms` holds (term, repeats in the item). Documents that tie with the
        last place are all returned.
        """
        lists = [(self._starts[t], self._starts[t + 1], n) for t, n in terms if self._starts[t] < self._starts[t + 1]]
        lower = np.zeros(self.size, np.int64)
        unread = np.ones((len(lists), self.size), bool)
        ceiling = np.array([n * self._impact[a] for a, _, n in lists], np.int64)
        open_docs = np.ones(self.size, bool)
        depth, step = 0, _FIRST_READ
        while True:
            for i, (a, b, n) in enumerate(lists):
                at = slice(min(a + depth, b), min(a + depth + step, b))
                doc = self._doc[at]
                lower[doc] += n * self._impact[at]
                unread[i, doc] = False
                ceiling[i] = n * self._impact[at.stop] if at.stop < b else 0
            depth, step = depth + step, 4 * step
            if self.size > top:
                floor = max(floor, int(np.partition(lower, -top)[-top]))
            candidates = np.flatnonzero(open_docs)
            room = ceiling.astype(float) @ unread[:, candidates]  # whole numbers far below 2 ** 53
            reach = lower[candidates] + room.astype(np.int64) >= max(floor, 1)
            open_docs[candidates[~reach]] = False
            if not room[reach].any():
                found = candidates[reach]
                return found, lower[found]


def _search(docs: DataFrame, items: list[list[tuple[int, int]]], number: dict[bytes, int], weights: np.ndarray, documents: int, words: int, top: int) -> DataFrame:
    """(item, doc_id, score): the `top` best documents of each task for each item, by its place in `items`."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
        ids, texts, chars = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                texts.append(text)
                chars += len(text)
                if len(ids) == _SHARD_ROWS or chars > _SHARD_CHARS:
                    yield ids, texts
                    ids, texts, chars = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for ids, texts in shards(batches):
            lists, ids = ImpactLists(texts, number, weights, documents, words), np.array(ids, np.int64)
            for i, terms in enumerate(items):
                seen, scores = best[i]
                docs_found, more = lists.best(terms, top, int(scores[-1]) if len(scores) == top else 1)
                seen, scores = np.concatenate([seen, ids[docs_found]]), np.concatenate([scores, more])
                order = np.lexsort((seen, -scores))[:top]
                best[i] = seen[order], scores[order]
        places = np.repeat(np.arange(len(items)), [len(s) for s, _ in best])
        columns = [places, *(np.concatenate([b[k] for b in best]) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    kept = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    return kept.mapInArrow(run, "item long, doc_id long, score long")


def search(items: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best documents for each item: `item_id`, `rank` (from 1), `doc_id` and `score`, ties by ascending id.

    `items` has `item_id` and `text`, `docs` has `doc_id` and `text`. A
    document scores, for each term of the item and repeat, a weight that falls with the
    number of documents that hold the term, times a share that rises with the
    term's occurrences and falls with the document's length.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    whole = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    spark = docs.sparkSession
    best = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    for block in _item_blocks(whole):
        number = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        counts = _counts(docs, number)
        documents, words = counts.get(_DOCUMENTS, 0), counts.get(_WORDS, 0)
        if not (documents and number):
            continue
        held = [counts.get(i, 0) for i in range(len(number))]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held], np.int64)
        found = _search(docs, [[(number[t], n) for t, n in terms.items()] for _, terms in block], number, weights, documents, words, top)
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item long, {best.schema['item_id'].simpleString().replace(':', ' ')}")
        best = best.unionByName(found.join(F.broadcast(ids), "item").drop("item"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to find where a corpus repeats or paraphrases it."""
    return search(spark.read.parquet(f"{folder}/benchmark.parquet"), read_documents(spark, folder))
