"""Exact duplicates: group by a 128-bit content hash, compare the bytes, keep the smallest id.

Two texts are equal when they are identical after every run of ASCII white
space became one space; a NULL text counts as empty. Rows are grouped by hash
and by the text itself, so a hash collision splits into the texts it mixes.
Copies are combined before the shuffle: a text that a third of all rows hold
travels once per map task.

Defined results: a NULL id comes after every other id; rows that repeat both
id and text are one document, all of them reported as kept by `mark_copies`
and one of them returned by `drop_copies`. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.text import one_space, read_documents

_LAST = 2**63 - 1  # stands for a NULL id


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Id, normalised text and both digests of each row. The second digest tells texts apart whose hash is equal."""
    text = docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(_LAST)).alias("id"), one_space(docs[text_col]).alias("body"), *more
    )
    return text.withColumns({"hash": F.unhex(F.md5("body")), "sha256": F.sha2("body", 256)})


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per different text: its digests, smallest id and number of rows."""
    groups = _keyed(docs, id_col, text_col).groupBy("hash", "sha256", "body")
    return groups.agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("group_size")).drop("body")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: its id, `keep_id` (the row of its group that stays), `group_size`, `kept`, `text_sha256`."""
    rows = _keyed(docs, id_col, text_col).select("id", "hash", "sha256")
    joined = rows.join(_texts(docs, id_col, text_col), ["hash", "sha256"])
    return joined.select(
        F.nullif("id", F.lit(_LAST)).alias(id_col),
        F.nullif("first_id", F.lit(_LAST)).alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("first_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, with one row left of each different text."""
    rows = _keyed(docs, id_col, text_col, F.struct(*[docs[c] for c in docs.columns]).alias("doc")).drop("body")
    keepers = _texts(docs, id_col, text_col).select("hash", "sha256", F.col("first_id").alias("id"))
    key = ["hash", "sha256", "id"]
    return rows.join(keepers, key, "left_semi").dropDuplicates(key).select("doc.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return mark_copies(read_documents(spark, folder))
