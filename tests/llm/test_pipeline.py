"""The corpus pipeline on made-up documents whose other columns have the names of results."""

from __future__ import annotations

import os
import random

import corpus_pipeline

EXTRA = ["copies", "size", "target", "hit", "shard", "score", "class_id", "lang_pred"]


def test_all_stages_keep_extra_columns(spark, scratch_dir):
    rng = random.Random(2)
    words = {"en": ["the", "house", "green", "garden", "with"], "it": ["la", "casa", "verde", "con", "il"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice("abcd") for _ in range(60))
    rows = [(i, text(lang), lang, f"s{i % 3}") for i, lang in enumerate(["en", "it"] * 30)]
    leaked = " ".join(f"item{i}" for i in range(12))
    rows += [(100, rows[0][1], "en", "s0"), (101, None, "en", None), (102, "", None, "s1"), rows[1],
             (103, rows[2][1] + " " + leaked, "en", "s0")]
    docs = spark.createDataFrame([(*r, *[f"{c}{r[0]}" for c in EXTRA]) for r in rows],
                                 ", ".join(f"{c} string" for c in ["doc_id", "text", "lang", "source",
                                                                   *EXTRA]).replace("doc_id string",
                                                                                    "doc_id long"))
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([("1", leaked)], "item_id string, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet"))
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, scratch_dir)
        assert after.columns == docs.columns, name
        before = after.cache()
    out = corpus_pipeline.run(spark, scratch_dir)
    assert out.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    got = out.collect()
    assert not {100, 101, 102, 103} & {r.doc_id for r in got} and len({r.doc_id for r in got}) > 30
    assert all(r[c] == f"{c}{r.doc_id}" for r in got for c in EXTRA if c != "shard")
