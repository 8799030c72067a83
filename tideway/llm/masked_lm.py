"""Masked pseudo-likelihood: how well a small network predicts each word of a text from both sides.

The network sees `REACH` words to the left and to the right of a hidden word,
adds up one embedding per place and word, and gives the hidden word's
probability in two steps: its group of 32 words, then the word in the group.
The summed logarithms over all words of a text are its score.

The vocabulary comes from word counts of the whole corpus. The words beyond the
most frequent ones share hashed entries of the network; such a word's probability
is that of its entry times the word's smoothed share of the entry's count. The
counts of all words stay a table, which grows with the corpus. Training also reads the whole corpus: in each round every
task trains its share of the texts from the same start, and the networks are
averaged by the number of words, 32 at a time, so only one finished network
reaches the driver. A NULL or empty text has no words: its sum is 0 and its
mean is NULL. Repeated rows get equal scores. An empty table gives an empty one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.text import read_documents
from tideway.sources.sinks import stage_table

GROUP = 32
ENTRIES = GROUP * GROUP
FREQUENT = 768  # the other entries are shared by hash
REACH = 2
WIDTH = 16
ROUNDS = 2
BATCH = 8192
_FAN_IN = 32
UNSEEN = 0.5  # added to each word's count, and the count of all words of an entry that the corpus lacks
_SHAPES = {
    "near": (2 * REACH, ENTRIES + 1, WIDTH), "near0": (WIDTH,), "group": (WIDTH, GROUP), "group0": (GROUP,),
    "inside": (GROUP, WIDTH), "word": (WIDTH, GROUP), "word0": (GROUP,),
}
_SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())


class Vocabulary:
    """Words to entries; the entry after the last one marks the ends of a text.

    `unseen` holds, for each entry, the logarithm of the share that a word has
    which the corpus lacks: 0 for entries of a single word.
    """

    def __init__(self, frequent: list[bytes], unseen: np.ndarray):
        self.entries = {w: i for i, w in enumerate(frequent)}
        self.unseen = unseen

    def sharing(self, text: str | None) -> Counter:
        """How often each word of a text that shares its entry occurs there."""
        return Counter(w for w in (text or "").encode().split() if w not in self.entries)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """One line of entries with REACH end marks around each text, and each text's number of words."""
        known, edge, line, sizes = self.entries, [ENTRIES] * REACH, [ENTRIES] * REACH, []
        for text in texts:
            words = (text or "").encode().split()
            line += [known[w] if w in known else FREQUENT + crc32(w) % (ENTRIES - FREQUENT) for w in words]
            line += edge
            sizes.append(len(words))
        return np.array(line, np.int32), np.array(sizes)


class Network:
    """Weights as views of one flat vector."""

    def __init__(self, flat: np.ndarray | None = None, seed: int = 0):
        self.flat = np.random.default_rng(seed).normal(0, 0.1, _SIZE).astype(np.float32) if flat is None else flat
        at = np.cumsum([0, *[int(np.prod(s)) for s in _SHAPES.values()]])
        self.w = {k: self.flat[a:b].reshape(s) for (k, s), a, b in zip(_SHAPES.items(), at, at[1:])}

    def _hidden(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        places = [*range(-REACH, 0), *range(1, REACH + 1)]
        total = self.w["near0"] + self.w["near"][0][line[at + places[0]]]
        for table, place in zip(self.w["near"][1:], places[1:]):
            total += table[line[at + place]]
        return np.tanh(total)

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        np.exp(logits - logits.max(1, keepdims=True), out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits

    def _predict(self, line: np.ndarray, at: np.ndarray) -> tuple:
        w, hidden = self.w, self._hidden(line, at)
        group, word = np.divmod(line[at], GROUP)
        inner = hidden + w["inside"][group]
        return hidden, inner, group, word, self._softmax(hidden @ w["group"] + w["group0"]), self._softmax(inner @ w["word"] + w["word0"])

    def log_probabilities(self, line: np.ndarray) -> np.ndarray:
        """Of each word of the line, in order, the end marks left out."""
        out = []
        where = np.flatnonzero(line != ENTRIES)
        for i in range(0, len(where), BATCH):
            _, _, group, word, p_group, p_word = self._predict(line, where[i : i + BATCH])
            rows = np.arange(len(group))
            out.append(np.log(p_group[rows, group] * p_word[rows, word] + 1e-30))
        return np.concatenate([*out, np.empty(0, np.float32)])

    def train(self, line: np.ndarray, squares: np.ndarray, rate: float = 0.1) -> None:
        """One Adagrad pass over the line; `squares` collects the squared gradients."""
        where = np.flatnonzero(line != ENTRIES)
        step = Network(np.zeros(_SIZE, np.float32))
        for i in range(0, len(where), BATCH):
            at = where[i : i + BATCH]
            hidden, inner, group, word, p_group, p_word = self._predict(line, at)
            rows = np.arange(len(at))
            p_group[rows, group] -= 1
            p_word[rows, word] -= 1
            p_group /= len(at)
            p_word /= len(at)
            w, g = self.w, step.w
            g["group"][:], g["group0"][:] = hidden.T @ p_group, p_group.sum(0)
            g["word"][:], g["word0"][:] = inner.T @ p_word, p_word.sum(0)
            back = p_word @ w["word"].T
            which = np.zeros((len(at), GROUP), np.float32)
            which[rows, group] = 1
            g["inside"][:] = which.T @ back
            back = (back + p_group @ w["group"].T) * (1 - hidden * hidden)
            g["near0"][:] = back.sum(0)
            g["near"][:] = 0
            for table, place in zip(g["near"], [*range(-REACH, 0), *range(1, REACH + 1)]):
                seen = line[at + place]
                order = np.argsort(seen, kind="stable")
                entries, starts = np.unique(seen[order], return_index=True)
                table[entries] = np.add.reduceat(back[order], starts)
            squares += step.flat**2
            self.flat -= rate * step.flat / np.sqrt(squares + 1e-8)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of every word of all texts, counted in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).to_pylist():
                found.update((text or "").encode().split())
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The FREQUENT most common words, and what the others add up to in each shared entry."""
    frequent = [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    unseen = np.zeros(ENTRIES)
    others = counts.where(~F.col("word").isin(frequent)) if frequent else counts
    entry = (F.lit(FREQUENT) + F.crc32("word") % (ENTRIES - FREQUENT)).alias("entry")
    for r in others.groupBy(entry).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        unseen[r["entry"]] = np.log(UNSEEN / (r["n"] + UNSEEN * (r["words"] + 1)))
    return Vocabulary(frequent, unseen)


def _average(networks: DataFrame) -> Network | None:
    """Mean of (n, weights) rows weighted by n, in a tree of tasks."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(_SIZE, np.float64), 0
        for batch in batches:
            for size, flat in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total += size * np.frombuffer(flat, np.float32).astype(np.float64)
                n += size
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([(total / n).astype(np.float32).tobytes()], pa.binary())], names=["n", "weights"])

    networks = stage_table(networks, "networks")
    left = networks.count()
    while left > 1:
        left = -(-left // _FAN_IN)
        networks = networks.repartition(left).mapInArrow(merge, "n long, weights binary")
    row = networks.first()
    return Network(np.frombuffer(row["weights"], np.float32).copy()) if row else None


def fit(docs: DataFrame, rounds: int = ROUNDS, id_col: str = "doc_id", text_col: str = "text") -> tuple[Vocabulary, Network, DataFrame]:
    """Vocabulary, network and word counts of a corpus; each text trains in one of the rounds."""
    texts = docs.select(docs[text_col].alias("text"), F.pmod(F.xxhash64(docs[id_col], docs[text_col]), F.lit(rounds)).alias("round"))
    counts = stage_table(word_counts(texts.select("text")), "word-counts")
    vocabulary, network = _vocabulary(counts), Network()
    for current in range(rounds):
        start = network.flat

        def train(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, squares, n = Network(start.copy()), np.zeros(_SIZE, np.float32), 0
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    line, sizes = vocabulary.encode(batch.column(0).slice(at, 500).to_pylist())
                    own.train(line, squares)
                    n += int(sizes.sum())
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([own.flat.tobytes()], pa.binary())], names=["n", "weights"])

        share = texts.where(F.col("round") == current).select("text")
        network = _average(share.mapInArrow(train, "n long, weights binary")) or network
    return vocabulary, network, counts


def score(
    docs: DataFrame, vocabulary: Vocabulary, network: Network, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """For each row: id, `n_words`, `log_likelihood` (sum) and `mean_log_likelihood`."""
    unseen = np.append(vocabulary.unseen, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part.column(1).to_pylist()
                line, sizes = vocabulary.encode(texts)
                found = network.log_probabilities(line) + unseen[line[line != ENTRIES]]
                sums = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
                ends = np.cumsum(sizes)
                sharing = [vocabulary.sharing(t) for t in texts]
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(c) for c in sharing])]), pa.int32())
                words = pa.ListArray.from_arrays(offsets, pa.array([w for c in sharing for w in c], pa.binary()))
                times = pa.ListArray.from_arrays(offsets, pa.array([n for c in sharing for n in c.values()], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(sums[ends] - sums[ends - sizes]), words, times],
                    names=[id_col, "n_words", "unseen_likelihood", "words", "times"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, unseen_likelihood double, words array<binary>, times array<int>"
    # staged, so that both reads of a row see the same number
    rows = stage_table(docs.select(docs[id_col], docs[text_col]).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "word-scores")
    each = rows.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times")
    gains = each.join(counts.select("word", F.log1p(F.col("n") / UNSEEN).alias("gain")), "word")
    seen = gains.groupBy("row").agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))
    total = F.col("unseen_likelihood") + F.coalesce("gain", F.lit(0.0))
    scored = rows.drop("words", "times").join(seen, "row", "left").select(id_col, "n_words", total.alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def pseudo_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable the words of every document are, by a network trained on the corpus itself."""
    docs = read_documents(spark, folder)
    return score(docs, *fit(docs))
