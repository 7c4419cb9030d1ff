"""Stages of the corpus pipeline on made-up rows with repeated ids."""

import random
from collections import Counter

import corpus_pipeline
from corpus_pipeline import one_of_each_group, without_benchmarks

SCHEMA = "doc_id long, text string, source string"


def _text(rng, n=60):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def test_stages_decide_by_row_and_not_by_id(spark, tmp_path):
    rng = random.Random(8)
    copied, unique, twice, other, item = (_text(rng) for _ in range(5))
    rows = [(1, copied, "a"), (2, copied, "a"), (2, unique, "b"), (3, twice, "a"), (3, twice, "a"), (4, other, "a"), (5, None, "a"), (6, "", "b"), (None, _text(rng), "a")]
    kept = one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "source"]
    texts = Counter(r.text for r in kept.collect())
    assert texts == Counter({r[1]: 1 for r in rows})

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = f"{_text(rng)} {item} {_text(rng)}"
    docs = spark.createDataFrame([(7, leaked, "a"), (7, unique, "a"), (None, other, "b")], SCHEMA)
    assert sorted(r.text for r in without_benchmarks(spark, docs, str(tmp_path)).collect()) == sorted([unique, other])


def test_shuffle_files_go_with_each_stage(spark, tmp_path, monkeypatch):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, during = spark.conf.get(name), []
    spark.createDataFrame([(1, "a b", "a")], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", lambda spark, docs, folder: during.append(spark.conf.get(name)) or docs)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert during == ["true"]
    assert spark.conf.get(name) == before
