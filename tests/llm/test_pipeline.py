"""The whole pipeline on small rows made up for this test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    rng = np.random.default_rng(11)
    words = [f"{'abcdefgh'[i % 8] * (2 + i % 6)}{i}" for i in range(500)]
    prose = [" ".join(rng.choice(words, 90)) for _ in range(300)]
    near = [t.replace(t.split()[45], "changed", 1) for t in prose[:40]]
    texts = [*prose, *near, *prose[:50], None, "", "too short", " ".join(w + "###" for w in rng.choice(words, 80))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key int"
    rows = [(i, t, "en", "s", len(t or ""), 7) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[0]], schema)
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    docs, kept = frame, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == frame.columns, name
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert kept[0] == [0, *range(390)]
    assert kept[1] == list(range(340))
    assert kept[2] == list(range(300))
    assert set(kept[3]) <= set(range(300))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(kept[3])
    assert max(r["offset"] + r["length"] for r in packed) <= 4096


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
