"""From raw documents to packed training sequences, in five stages.

Each stage reads all rows that the one before it kept, and its result is
written as Parquet before the next one starts. All stages but the last return
the columns of `documents`.

NULL and empty texts fail the quality rules and go with the first stage. Of
repeated rows one stays. An empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tideway.llm import exact_dedup, mixing, near_duplicates, packing, quality_rules
from tideway.llm.text import read_documents
from tideway.sources.sinks import stage_table, unstage


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the hard rules or lie far from their language and source."""
    return quality_rules.keep_regular(docs)


def copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each different text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word n-grams."""
    return near_duplicates.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin large ones."""
    return mixing.mix(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality rules", quality),
    ("exact copies", copies),
    ("near copies", near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a corpus folder."""
    docs, before = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before is not None:
            unstage(before)
        before = docs
    return docs
