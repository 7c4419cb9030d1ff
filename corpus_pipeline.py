"""From raw documents to token shards for training, in five stages.

Each stage gets what the one before kept, written as Parquet and read again, so a lost executor
never costs more than one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.decontaminate import find_benchmark_passages
from foldwise.llm.language import held_out, keep_known_languages, train_language_model
from foldwise.llm.mixing import mixed_documents
from foldwise.llm.ngram_join import ngram_jaccard_components
from foldwise.llm.token_shards import read_token_index, write_token_shards
from foldwise.session import new_output_dir
from foldwise.storage import materialize, shuffles_freed


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null texts and those without a letter."""
    return keep_known_languages(docs, train_language_model(docs.filter(~held_out())))


def _with_row_id(docs: DataFrame) -> DataFrame:
    """``__row`` differs wherever id or text do, so texts that share an id are told apart."""
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows with the same id and text."""
    rows = _with_row_id(docs)
    groups = ngram_jaccard_components(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    groups = materialize(groups, "groups")
    kept = rows.join(groups.filter("__row <> component_id").select("__row"), "__row", "left_anti")
    again = groups.groupBy("__row").count().filter("count > 1").select("__row")
    once = kept.join(again, "__row", "left_semi").dropDuplicates(["__row"])
    return kept.join(again, "__row", "left_anti").unionByName(once).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with a few words changed."""
    rows = _with_row_id(docs)
    found = find_benchmark_passages(rows.select(F.col("__row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = materialize(found.select(F.col("doc_id").alias("__row")).distinct(), "benchmark-documents")
    return rows.join(found, "__row", "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares of the mix."""
    return mixed_documents(docs)


def as_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the mix and list what the shards hold."""
    path = new_output_dir(spark, "token-shards")
    write_token_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=2)
    return read_token_index(spark, path)


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_by_source),
    ("tokens", as_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the index of the token shards."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with shuffles_freed(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
