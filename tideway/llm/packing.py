"""Packing documents into training sequences of a fixed number of tokens.

Bounded-space online best-fit: each task packs the pieces it meets, in order,
and keeps a fixed number of sequences open. A bit set keyed by free space finds
the fullest open sequence that still has room; if none has and all places are
taken, the fullest sequence closes first. What is still open when the tasks end
is packed again, as whole blocks, by 32 times fewer tasks, until one task is
left. So no task ever sees more than its own pieces or 32 times `open_bins`
blocks.

Only documents longer than a sequence are cut. A NULL text is empty and holds
just the end-of-text id. Rows that repeat an id are packed one by one. An
empty table gives an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tideway.llm.text import read_documents
from tideway.llm.tokens import word_tokenizer
from tideway.sources.sinks import stage_table

CAPACITY = 4096
OPEN_BINS = 512
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
_FAN_IN = 32


def tokenize(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of at most `capacity` tokens: id, `piece` (from 0), `start`, `length`, and `ids` as uint32 bytes."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows, pieces, starts, ids = [], [], [], []
                for row, body in enumerate(tokenizer.encode(part.column(1).to_pylist())):
                    body += end
                    for piece, at in enumerate(range(0, len(body), 4 * capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(at // 4)
                        ids.append(body[at : at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(docs[id_col], docs[text_col])
    return columns.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


class BestFit:
    """Online best-fit with at most `places` open bins."""

    def __init__(self, capacity: int, places: int):
        self.capacity, self.places = capacity, places
        self.bins: dict[int, list[int]] = {}  # free space -> open bins
        self.free = 0  # bit i is set if an open bin has i free
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        here = self.bins[space]
        found = here.pop()
        if not here:
            self.free &= ~(1 << space)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset of the next item."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            found = self._take(space)
        else:
            if self.open == self.places:
                self._take((self.free & -self.free).bit_length() - 1)
            space, found = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.bins.setdefault(left, []).append(found)
            self.free |= 1 << left
            self.open += 1
        return found, self.capacity - space

    def unfinished(self) -> list[tuple[int, int]]:
        """(bin, filled) of every bin that is still open."""
        return [(b, self.capacity - space) for space, here in self.bins.items() for b in here]


def _pack_once(items: DataFrame, level: int, capacity: int, open_bins: int) -> DataFrame:
    """`items` with `bin` and `offset`, and one row without an item for each open bin: `bin`, `filled`."""
    at = items.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFit(capacity, open_bins)
        base = (level << 57) + (TaskContext.get().partitionId() << 32)
        schema = None
        for batch in batches:
            placed = [packer.place(n) for n in batch.column(at).to_pylist()]
            extra = [pa.array([base + b for b, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64()), pa.nulls(len(placed), pa.int64())]
            out = pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "bin", "offset", "filled"])
            schema = out.schema
            yield out
        if rest := packer.unfinished():
            blank = [pa.nulls(len(rest), f.type) for f in list(schema)[:-3]]
            ends = [pa.array([base + b for b, _ in rest], pa.int64()), pa.nulls(len(rest), pa.int64()), pa.array([n for _, n in rest], pa.int64())]
            yield pa.RecordBatch.from_arrays([*blank, *ends], names=schema.names)

    fields = [StructField(f.name, f.dataType, True) for f in items.schema]
    return items.mapInArrow(run, StructType([*fields, *[StructField(c, LongType()) for c in ("bin", "offset", "filled")]]))


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """`pieces`, which have a `length` of 1 to `capacity`, with `sequence_id` and the `offset` of each in its sequence."""
    packed = stage_table(_pack_once(pieces, 0, capacity, open_bins), "packed")
    out = packed.where("filled is null").drop("filled").withColumnRenamed("bin", "sequence_id")
    tasks, level, blocks = max(1, packed.rdd.getNumPartitions()), 1, packed.where("filled is not null")
    tasks = max(tasks, pieces.rdd.getNumPartitions())
    while tasks > 1:
        tasks = -(-tasks // _FAN_IN)
        items = blocks.select(F.col("bin").alias("block"), F.col("filled").alias("length"))
        again = stage_table(_pack_once(items.repartition(tasks, "block"), level, capacity, open_bins), "repacked")
        moved = again.where("filled is null").select("block", F.col("bin").alias("to"), F.col("offset").alias("shift"))
        out = out.join(moved, out["sequence_id"] == moved["block"], "left").select(
            *[out[c] for c in out.columns if c not in ("sequence_id", "offset")],
            F.coalesce("to", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
        blocks, level = again.where("filled is not null"), level + 1
    return out


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids.

    `tokenizer_dir` holds the tokenizer file and defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_documents(spark, folder), path)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Placement of every piece of `docs`; the ids themselves stay with `tokenize`, which gives the same pieces again."""
    pieces = tokenize(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
