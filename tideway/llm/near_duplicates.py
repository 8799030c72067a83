"""Near duplicates: an exact Jaccard join of word n-gram sets by parity sketches.

Every distinct n-gram of a text flips one bit of a sketch (an XOR), so the
Hamming distance of two sketches never exceeds the symmetric difference of the
two sets. The similarity bound and the sizes limit that difference to some D.
A sketch cut into D + 1 blocks therefore agrees in at least one block with the
sketch of every similar text: texts meet only where a whole block is equal.
D grows with the size, so texts are sketched per size band, and in the next
band too if a similar text may lie there. A few blocks more than D + 1 are cut, so similar
texts agree in that many more, and every text may leave out as many of its
blocks: those that most texts have, such as a passage that many documents share.

Texts with equal sets are one node. Pairs inside one component need no further
look, so pairs are verified in three steps, each only between texts that the
steps before have not joined: first one pair for each text, with the smallest
id of one of its buckets; then the other pairs with a bucket's smallest id;
last the few members outside a bucket's main component, which meet all others
of the bucket. Every pair has to pass the Hamming distance of whole sketches
and is then compared exactly. No pair is capped or sampled, and copies are
never expanded into all pairs.

To be compared, texts travel to their partner, at most `MEMBERS_AT_ONCE` with one
copy of it, so a text with very many partners is spread over tasks.

Words are parted by ASCII white space, with A-Z in lower case. A text of fewer
words than an n-gram is one n-gram; a text without words, or NULL, has an
empty set and no partner. Rows that repeat an id share one component. An empty
table gives an empty one.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.text import read_documents
from tideway.operators.components import component_roots
from tideway.sources.sinks import stage_table, unstage

GRAM = 5
SIMILARITY = 80
BAND_RATIO = 1.25
MEMBERS_AT_ONCE = 1000
PASSES = 2
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit scramble of each element (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def gram_set(text: str | None, gram: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a text."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    # two 32-bit checksums with different starts make a 64-bit hash of a word
    low = np.fromiter(map(crc32, words), np.uint64, len(words))
    high = np.fromiter((crc32(w[::-1], 0x5BD1E995) for w in words), np.uint64, len(words))
    hashes = _mix(low | (high << np.uint64(32)))
    size = min(gram, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mix(out + hashes[i : len(words) - size + 1 + i])
    return np.unique(out)


@functools.cache
def _band_end(band: int) -> int:
    """Largest set size of a size band."""
    return band if band < 8 else int(8 * BAND_RATIO ** (band - 7))


def _band(size: int) -> int:
    band = size if size < 8 else 7 + max(0, math.ceil(math.log(size / 8) / math.log(BAND_RATIO)) - 1)
    while _band_end(band) < size:
        band += 1
    return band


@functools.cache
def _blocks(band: int, similarity: int) -> tuple[int, int]:
    """(blocks, spare): similar sets of this band agree in more than `spare` of the blocks."""
    end = _band_end(band)
    most = 2 * end * (100 - similarity) // (100 + similarity)
    blocks = most + 1
    empty = blocks * math.exp(-end / BAND_RATIO / blocks)
    spare = math.ceil(empty + 3 * math.sqrt(empty)) + most // 4 if most else 0
    return blocks + spare, spare


def block_keys(grams: np.ndarray, similarity: int) -> tuple[np.ndarray, list[int]]:
    """Bucket keys of a set, one per sketch block, and how many of each band it may leave out.

    There are keys for its size band and for the next if similar sets reach it;
    the last two bits of a key tell the bands apart. A block's key is the XOR
    of its odd bits' hashes. Equal pairs of bits cancel, as they do in the
    sketch, so no bit array is needed. Empty blocks are the first to be left out.
    """
    keys, spares = [], [0] * 4
    for band in range(_band(len(grams)), _band(len(grams) * 100 // similarity) + 1):
        blocks, spare = _blocks(band, similarity)
        block = (grams % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        filled, starts = np.unique(block[order], return_index=True)
        values = np.zeros(blocks, np.uint64)
        values[filled] = np.bitwise_xor.reduceat(_mix(grams[order] >> np.uint64(8)), starts)
        use = np.arange(blocks) if blocks - len(filled) > spare else filled
        spares[band % 4] = spare - (blocks - len(use))
        mixed = _mix(values[use] + _mix(use.astype(np.uint64) + np.uint64(band << 32)))
        keys.append(mixed & ~np.uint64(3) | np.uint64(band % 4))
    return np.concatenate(keys), spares


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """All n-grams XORed into a bit sketch: a power of two of 64-bit numbers, with at least two bits for each n-gram."""
    bits = 64 << max(2, (len(grams) // 32).bit_length())
    odd = np.bincount((grams >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _stage_texts(rows: DataFrame, name: str) -> DataFrame:
    """`stage_table` for Python stages that read texts: they get 1000 at a time, which bounds the memory of a worker."""
    conf, key = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(key)
    conf.set(key, "1000")
    try:
        return stage_table(rows, name)
    finally:
        conf.set(key, before)


def _signatures(texts: DataFrame, gram: int, similarity: int) -> DataFrame:
    """Per text: id, `n` (set size), `set_key`, `sketch`, bucket `keys`, and `spares`, how many keys of each band it may leave out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(t, gram) for t in batch.column(1).to_pylist()]
            keys = [block_keys(s, similarity) if len(s) else (s, [0] * 4) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    _lists([parity_sketch(s) for s in sets]),
                    _lists([k for k, _ in keys]), pa.array([n for _, n in keys], pa.list_(pa.int32())),
                ],
                names=["id", "n", "set_key", "sketch", "keys", "spares"],
            )

    return texts.mapInArrow(run, "id long, n long, set_key binary, sketch array<long>, keys array<long>, spares array<int>")


def _shared_blocks(rows: DataFrame) -> DataFrame:
    """(id, key, centre) of all blocks that bring texts together; `centre` is the smallest id with the key.

    Keys go through the shuffle in `PASSES` parts, so it never holds all of
    them. A text leaves out its most common keys, as many as it may; both
    texts of a pair order theirs alike, so the rarest key that they share stays.
    """
    parts = []
    for i in range(PASSES):
        keys = rows.select("id", F.explode("keys").alias("key")).where(F.shiftrightunsigned("key", 2) % PASSES == i)
        keyed = keys.repartition("key")  # one shuffle serves both uses, as both read the same columns
        common = keyed.groupBy("key").agg(F.count("id").alias("texts")).where("texts > 1")
        parts.append(stage_table(keyed.join(common, "key"), "common-keys"))
    band = F.col("key").bitwiseAND(F.lit(3))
    place = F.row_number().over(Window.partitionBy("id", band).orderBy(F.desc("texts"), F.desc("key")))  # a text's own blocks
    ranked = reduce(DataFrame.unionByName, parts).join(rows.select("id", "spares"), "id").withColumn("place", place)
    kept = ranked.where(F.col("place") > F.col("spares")[band.cast("int")]).select("id", "key").repartition("key")
    centres = kept.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    shared = stage_table(kept.join(centres.drop("last"), "key"), "shared-blocks")
    unstage(*parts)
    return shared


def _similar(pairs: DataFrame, texts: DataFrame, gram: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, staged."""
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_AT_ONCE).cast("int").alias("parts"))
    members = pairs.join(groups, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.lit(1).alias("role"), F.col("b").alias("id"))
    centres = groups.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role"), F.col("a").alias("id"))
    travels = stage_table(members.unionByName(centres), "travels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, sets = None, []
        for batch in batches:
            found = []
            for a, role, b, text in zip(*(c.to_pylist() for c in batch.columns)):
                grams = gram_set(text, gram)
                if role:
                    if any((100 + similarity) * _shared(grams, s) >= similarity * (len(grams) + len(s)) for s in sets):
                        found.append((a, b))
                else:
                    centre, sets = a, [*(sets if a == centre else []), grams]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    met = texts.join(travels, "id").repartition("a", "part").sortWithinPartitions("a", "part", "role").select("a", "role", "id", "text")
    links = _stage_texts(met.mapInArrow(run, "a long, b long"), "links")
    unstage(travels)
    return links


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """How many elements two sorted sets share."""
    at = np.searchsorted(y, x)
    return int(np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x)) if len(y) else 0


def _possible(similarity: int) -> Column:
    """Whether the sizes and sketches of two sets, n_a, n_b, sketch_a and sketch_b, leave room for the similarity.

    A sketch of twice the length is folded first: its halves, XORed, are the
    sketch of half the length. With sizes further apart sketches say nothing.
    """
    xor = lambda a, b: a.bitwiseXOR(b)

    def flipped(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, xor), F.lit(0), lambda total, flips: total + F.bit_count(flips))

    def folded(sketch: Column) -> Column:
        size = F.size(sketch).cast("int")
        return F.zip_with(F.slice(sketch, F.lit(1), F.shiftright(size, 1)), F.slice(sketch, F.shiftright(size, 1) + 1, F.shiftright(size, 1)), xor)

    longer = F.size("sketch_a") - F.size("sketch_b")
    flips = (
        F.when(longer == 0, flipped(F.col("sketch_a"), F.col("sketch_b")))
        .when(longer == F.size("sketch_b"), flipped(folded(F.col("sketch_a")), F.col("sketch_b")))
        .when(-longer == F.size("sketch_a"), flipped(F.col("sketch_a"), folded(F.col("sketch_b"))))
        .otherwise(0)
    )
    near = (100 + similarity) * flips <= (100 - similarity) * (F.col("n_a") + F.col("n_b"))
    sizes = 100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")
    return sizes & near


def _one_of_each_set(keyed: DataFrame) -> DataFrame:
    """The signature with the smallest id of each set that is not empty.

    An aggregation combines copies before they travel, and all later steps read
    its result, so the long lists of keys are shuffled once.
    """
    rest = F.struct("n", "sketch", "keys", "spares")
    return keyed.where("n > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.min_by(rest, "id").alias("rest")).select(
        "set_key", "id", "rest.*")


def _stars(shared: DataFrame, signed: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of each bucket's smallest id with its other members that can be similar; `first` marks one for each b.

    A text has at most as many of them as it has blocks.
    """
    pairs = shared.where("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    sketches = signed.select("id", "n", "sketch").dropDuplicates(["id"])
    both = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
    first = F.col("a") == F.min("a").over(Window.partitionBy("b"))
    return both.where(_possible(similarity)).select("a", "b", first.alias("first"))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose texts are in different components."""
    a, b = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
    both = pairs.join(a, "a", "left").join(b, "b", "left")
    return both.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _main_parts(parts: DataFrame) -> DataFrame:
    """(key, main, parts): each bucket's largest component and its number of components.

    The larger root wins a tie, so that the order of the rows never matters.
    """
    return parts.groupBy("key").agg(F.max_by("root", F.struct("members", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))


def _strays(shared: DataFrame, roots: DataFrame, signed: DataFrame, similarity: int) -> DataFrame:
    """Pairs of a bucket in different components that sizes and sketches allow to be similar, without its smallest id."""
    rows = shared.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    parts = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("members"))
    sketches = signed.select("id", "n", "sketch").dropDuplicates(["id"])
    mixed = rows.join(_main_parts(parts).where("parts > 1"), "key").where("id > centre").join(sketches, "id")
    a, b = (mixed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "root", "main", "n", "sketch")]) for side in "ab")
    once = (F.col("root_b") == F.col("main_b")) | (F.col("id_a") < F.col("id_b"))
    outside = a.where(F.col("root_a") != F.col("main_a"))
    return outside.join(b, "key").where((F.col("root_a") != F.col("root_b")) & once & _possible(similarity)).select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b")
    ).distinct()


def link_similar(
    docs: DataFrame, gram: int = GRAM, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """For each row: id, `n_shingles`, and `component_id`, the smallest id that links of `similarity` percent reach."""
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    keyed = _stage_texts(_signatures(texts, gram, similarity), "signatures")
    members = stage_table(keyed.select("id", "n", "set_key"), "members")
    rows = stage_table(_one_of_each_set(keyed), "sets")
    unstage(keyed)
    shared = _shared_blocks(rows)
    distinct = stage_table(rows.drop("keys", "spares"), "sketches")
    unstage(rows)
    stars = stage_table(_stars(shared, distinct, similarity), "stars")
    links = _similar(stars.where("first").select("a", "b"), texts, gram, similarity)
    for step in ("other stars", "strays"):
        roots = stage_table(component_roots(links, "a", "b"), "roots")
        open_pairs = _apart(stars.where("not first"), roots) if step == "other stars" else _strays(shared, roots, distinct, similarity)
        pairs = stage_table(open_pairs, "pairs")
        links = links.unionByName(_similar(pairs, texts, gram, similarity))
        unstage(roots, pairs)
    unstage(shared, stars)
    roots = component_roots(links, "a", "b")
    nodes = distinct.select("set_key", F.col("id").alias("node"))
    return members.join(nodes, "set_key", "left").join(roots, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "node", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, gram: int = GRAM, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose id is the smallest of its component."""
    linked = link_similar(docs, gram, similarity, id_col, text_col)
    dropped = linked.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return link_similar(read_documents(spark, folder), gram=3, similarity=90)
