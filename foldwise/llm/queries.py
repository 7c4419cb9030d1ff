"""The corpus operators applied to whole tables, each as a job of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.collocations import find_collocations
from foldwise.llm.decontaminate import find_benchmark_passages
from foldwise.llm.exact_dedup import deduplicate_exact
from foldwise.llm.language import identify_languages
from foldwise.llm.mixing import mix_sources
from foldwise.llm.ngram_join import ngram_jaccard_components
from foldwise.llm.repeated_passages import find_repeated_passages
from foldwise.llm.secrets import labelled_runs, scan_secrets, span_list, train_models
from foldwise.llm.token_count import count_tokens
from foldwise.llm.token_shards import read_token_index, write_token_shards
from foldwise.llm.url_filter import Rule, filter_urls
from foldwise.session import new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_jaccard_components(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return deduplicate_exact(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out third."""
    return identify_languages(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary in TOKENIZER_DIR."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as compressed shards and list what they hold."""
    path = new_output_dir(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=2)
    return read_token_index(spark, path)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by patterns and by character models of random keys and of these texts."""
    docs = read_table(spark, folder, "documents")
    found = scan_secrets(docs, train_models(labelled_runs(docs)))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


#: Hosts and paths with a known verdict.
URL_RULES = [
    Rule("com", "/", allow=True),
    Rule("example.com", "/en/", allow=False),
    Rule("www.example.com", "/en/", allow=True),
    Rule("net", "/es/", allow=False),
    Rule("net", "/fr/", allow=False),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed, by URL rules and by its host's links."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of fifty words or more that documents share with others."""
    return find_repeated_passages(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(read_table(spark, folder, "documents"))
