"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate that brings its share of all text to
its target weight. Each document then draws its number of copies from the
Poisson distribution of its source's rate, by inverting the distribution at a
uniform number hashed from the seed and the document's id. So no document
depends on another one, reruns draw the same copies, and a source that holds a
third of all rows needs no sampling state. The copies are dealt out by hash
and sorted by hash within each partition, which shuffles the whole output.

Defined results: NULL sources form one source of their own; sources without a
target weight are left out; a NULL text weighs nothing but is copied like the
rest of its source; rows that repeat an id draw the same number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.text import read_documents
from tideway.sources.sinks import stage_table

#: Larger rates are drawn as sums of draws with at most this rate.
STEP_RATE = 32.0


def source_sizes(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(source, size): bytes of text per source."""
    return docs.groupBy(docs[source_col].alias("source")).agg(
        F.coalesce(F.sum(F.octet_length(docs[text_col])), F.lit(0)).alias("size")
    )


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights proportional to size ** exponent: 1 leaves the mix as it is, 0 makes all sources equal."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """(source, rate): mean copies per document so that the output is `growth` times the input in size."""
    joined = sizes.join(weights.withColumnRenamed("source", "target"), F.col("source").eqNullSafe(F.col("target")))
    totals = joined.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = growth * F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size"))
    return joined.join(totals).select("source", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def _inverted(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest is below double precision."""
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("table"))

    def more(s: Column, k: Column) -> Column:
        p = s["p"] * rate / k
        return F.struct(p.alias("p"), (s["sum"] + p).alias("sum"), F.concat(s["table"], F.array(s["sum"] + p)).alias("table"))

    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, more, lambda s: s["table"])


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """The rows of `docs`, each as often as drawn, with `copy` (from 1), in shuffled order."""
    draws = F.greatest(F.ceil(F.col("rate") / STEP_RATE), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("mix_source"), draws.alias("draws"), _inverted(F.col("rate") / draws).alias("table"))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"), docs[source_col].alias("mix_of")
    ).join(tables, F.col("mix_of").eqNullSafe(F.col("mix_source")))

    def drawn(n: Column, k: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("copies"), "id", k), 11) / F.lit(2.0**53)
        return n + F.size(F.filter(F.col("table"), lambda p: p <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), drawn)
    counted = rows.select("doc", "id", copies.alias("n")).where("n > 0")
    out = counted.select("doc", "id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "id", "copy")
    return out.withColumn("place", place).repartition("place").sortWithinPartitions("place", "id", "copy").select("doc.*", "copy")


def mix(docs: DataFrame, exponent: float = 0.5, growth: float = 1.0, seed: int = 0) -> DataFrame:
    """`docs` replicated to tempered source weights; see `replicate`."""
    sizes = stage_table(source_sizes(docs), "source-sizes")
    return replicate(docs, repetition_rates(sizes, tempered_weights(sizes, exponent), growth), seed)


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its small sources repeated and its large ones thinned, as large as before, shuffled."""
    return mix(read_documents(spark, folder))
