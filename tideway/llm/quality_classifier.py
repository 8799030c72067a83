"""Quality classifier: attention-based multiple-instance learning over the passages of a text.

Labels belong to whole documents, but often only some passages are bad. Every
passage of `PASSAGE` words is encoded, a gated attention learns from the
document labels which passages matter, and the attention-weighted passage
representation is scored (Ilse, Tomczak and Welling, 2018).

The network is small and is trained in numpy on at most `sample` labelled
documents, chosen by hash; scoring reads every passage of every text. A NULL
or empty text is one empty passage. If the labels hold only one class, every
text scores the share of ones (0.5 without labels). Repeated labels of an id
count by their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.text import read_documents

PASSAGE = 64
SAMPLE = 6000
HIDDEN = 16
THRESHOLD = 0.3

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#*$%&<>", b"\n", b"/@_=+~^\\{}[]"]
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)  # white space and non-ASCII bytes keep the last class
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[np.frombuffer(_chars, np.uint8)] = _i
_FEATURES = len(_CLASSES) + 1 + 4


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage: shares of character classes, word length, and how often words repeat."""
    body = (text or "").encode()
    words = body.split()
    if not words:
        return np.zeros((1, _FEATURES), np.float32)
    chars = np.frombuffer(body, np.uint8)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    first = np.arange(0, len(words), PASSAGE)
    count = np.diff(first, append=len(words)).astype(np.float32)
    passage = np.searchsorted(starts[first], np.arange(len(chars)), "right") - 1
    kinds = np.bincount(np.maximum(passage, 0) * 10 + _CLASS_OF[chars], minlength=10 * len(first)).reshape(-1, 10)
    size = kinds.sum(1, keepdims=True)
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    owner = np.arange(len(words)) // PASSAGE
    distinct = np.bincount(np.unique(owner << 32 | hashes) >> 32, minlength=len(first))
    again = np.bincount(owner[1:][hashes[1:] == hashes[:-1]], minlength=len(first))
    extra = np.stack([size[:, 0] / count / 10, distinct / count, again / count, np.log1p(count) / 5], 1)
    return np.concatenate([np.sqrt(kinds / size), extra], 1).astype(np.float32)


class AttentionPool:
    """The network: tanh encoder, gated attention, logistic output."""

    SHAPES = {"enc": (_FEATURES, HIDDEN), "enc0": (HIDDEN,), "att": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "pick": (HIDDEN,), "out": (HIDDEN,), "out0": (1,)}

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in self.SHAPES.items()}
        self.mean, self.scale = np.zeros(_FEATURES, np.float32), np.ones(_FEATURES, np.float32)
        self.constant: float | None = None

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        p = self.p
        h = np.tanh((x - self.mean) / self.scale @ p["enc"] + p["enc0"])
        t, g = np.tanh(h @ p["att"]), 1 / (1 + np.exp(-h @ p["gate"]))
        weight = np.exp(np.clip((t * g) @ p["pick"], -30, 30))
        sizes = np.diff(starts, append=len(x))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        pooled = np.add.reduceat(h * weight[:, None], starts)
        return h, t, g, weight, pooled, sizes, 1 / (1 + np.exp(-np.clip(pooled @ p["out"] + p["out0"], -30, 30)))

    def score(self, passages: list[np.ndarray]) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(passages), self.constant)
        starts = np.cumsum([0, *map(len, passages[:-1])])
        return self._forward(np.concatenate(passages), starts)[-1].astype(np.float64)

    def train(self, passages: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        """Full-batch Adam on the logistic loss with a small weight decay."""
        if len(np.unique(labels > 0.5)) < 2:
            self.constant = float(labels.mean()) if len(labels) else 0.5
            return
        x, starts = np.concatenate(passages), np.cumsum([0, *map(len, passages[:-1])])
        self.mean, self.scale = x.mean(0), x.std(0) + 0.02
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        scaled = (x - self.mean) / self.scale
        for step in range(1, steps + 1):
            h, t, g, weight, pooled, sizes, y = self._forward(x, starts)
            error = ((y - labels) / len(labels)).astype(np.float32)
            d_pool = np.repeat(error[:, None] * self.p["out"], sizes, 0)
            toward = (h * d_pool).sum(1)
            d_pick = weight * (toward - np.repeat(np.add.reduceat(toward * weight, starts), sizes))
            d_t = d_pick[:, None] * self.p["pick"] * g * (1 - t * t)
            d_g = d_pick[:, None] * self.p["pick"] * t * g * (1 - g)
            d_h = (d_pool * weight[:, None] + d_t @ self.p["att"].T + d_g @ self.p["gate"].T) * (1 - h * h)
            grads = {
                "enc": scaled.T @ d_h, "enc0": d_h.sum(0), "att": h.T @ d_t, "gate": h.T @ d_g, "pick": (t * g).T @ d_pick,
                "out": pooled.T @ error, "out0": error.sum(keepdims=True),
            }
            for k, grad in grads.items():
                grad = grad + 1e-4 * self.p[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad * grad
                self.p[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def held_out(id_col: str):
    """Whether an id's label is kept from training: CRC-32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AttentionPool:
    """Train on at most `sample` labelled rows that are not held out."""
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    chosen = usable.groupBy(F.col(id_col).alias("labelled_id")).agg(F.avg(label_col).alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("labelled_id")).limit(sample))
    texts = docs.select(docs[id_col].alias("labelled_id"), docs[text_col].alias("text")).join(chosen, "labelled_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [encode_passages(t).tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], names=["id", "label", "passages"])

    encoded = texts.select(F.col("labelled_id").cast("string"), "label", "text").mapInArrow(encode, "id string, label double, passages binary")
    rows = sorted(encoded.toLocalIterator(), key=lambda r: (r["id"], bytes(r["passages"])))
    model = AttentionPool()
    model.train([np.frombuffer(r["passages"], np.float32).reshape(-1, _FEATURES) for r in rows], np.array([r["label"] for r in rows], np.float32))
    return model


def score_documents(docs: DataFrame, model: AttentionPool, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; a higher score means label 1 is likelier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                scores = model.score([encode_passages(t) for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document of the corpus is to be of good quality."""
    docs = read_documents(spark, folder)
    scored = score_documents(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
