"""Exact de-duplication of whole texts, safe for texts that a large share of all rows repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.storage import materialize

#: Groups that the rows of one digest are dealt to before their winners meet.
SALTS = 32


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def deduplicate_exact(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex, salts: int = SALTS) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest doc_id.

    ``docs`` has doc_id (long) and text (string); other columns are ignored, and null text counts
    as empty. Returns one row per input row: doc_id, keep_id (the row that stays), group_size,
    kept and text_sha256. Rows that repeat both doc_id and text share one answer. A null doc_id
    stays only where its group has no other.

    Texts are combined in three steps: within each task, then within (digest, salt), then over
    the salts. So a repeated text reaches the last step at most ``salts`` times, however many
    rows hold it. Every step groups by the text itself beside its digest; ``digest`` only spreads
    the work, and two texts that share one stay apart.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    salted = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    texts = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    winners = materialize(texts.select("digest", "keep_id", "group_size"), "text-winners")
    shared = winners.groupBy("digest").count().filter("count > 1").select("digest")
    if shared.isEmpty():
        found = rows.select("doc_id", "digest", *_text_hash(digest)).join(winners, "digest")
    else:  # different texts under one digest: the text decides for these rows
        alone = winners.join(shared, "digest", "left_anti")
        both = texts.join(shared, "digest", "left_semi")
        columns = ["doc_id", "text_sha256", "keep_id", "group_size"]
        hashed = rows.withColumn("text_sha256", sha256_hex(F.col("text")))
        found = hashed.join(alone, "digest").select(columns).union(hashed.join(both, ["digest", "text"]).select(columns))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _text_hash(digest: Callable[[Column], Column]) -> list[Column]:
    """The SHA-256 of the text, taken from the digest where that is it already."""
    return [(F.col("digest") if digest is sha256_hex else sha256_hex(F.col("text"))).alias("text_sha256")]
