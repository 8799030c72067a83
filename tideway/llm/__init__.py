"""Operators that turn a document corpus into language-model training data.

Each module holds one operator over DataFrames and one job that applies it to
the `documents` table of a corpus folder. Nothing outside this package (and
`corpus_pipeline.py`, which chains some of them) imports it.
"""
