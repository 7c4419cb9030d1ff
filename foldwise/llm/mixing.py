"""Choosing how often each document enters a training mix, so that sources meet their weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.storage import materialize

#: Bits of the document hash, and those that one histogram resolves.
HASH_BITS = 60
STEP_BITS = 10

#: A word, as sizes count them.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the sources in code point order, null last, take ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double").alias("weight"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size).

    The targets share ``share`` times all sizes by weight. None exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight, until none is above.
    """
    cap = F.col("source_size") * F.lit(most)
    level = 0.0
    while True:
        over = F.col("weight") * F.lit(level) > cap
        total, fixed, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight:  # every source is at its cap, or there is none
            level = float("inf") if total else 0.0
            break
        raised = (total * share - fixed) / weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(F.col("weight") * F.lit(level), cap)).otherwise(F.lit(0.0)))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): the documents of a source with a smaller hash fill its ``left``.

    A histogram of sizes by the leading bits of the hash finds the bucket in which the budget
    runs out. Only the documents of that bucket go into the next, finer histogram, until the
    bucket holds one hash. That last document enters if this brings the total nearer.
    """
    done, open_, rows = None, budgets, sized
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        cells = rows.groupBy("source", F.shiftright("hash", shift).alias("cell")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))  # at most 2**STEP_BITS rows
        edge = materialize(
            cells.withColumn("before", upto - F.col("size"))
            .join(open_.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .filter((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("size")))
            .select("source", "cell", "low", "high", "size", (F.col("left") - F.col("before")).alias("left")),
            "mix-edges",
        )
        last = edge.filter("low = high").select("source", (F.col("low") + F.when(F.col("left") * 2 >= F.col("size"), 1).otherwise(0)).alias("threshold"))
        done = last if done is None else done.union(last)
        open_ = edge.filter("low < high").select("source", "left")
        if open_.isEmpty():
            break
        at = edge.filter("low < high").select(F.col("source").alias("of"), "cell")
        rows = materialize(
            rows.join(at, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", shift) == F.col("cell"))).select("source", "hash", "size"), "mix-bucket"
        )
    return done


def _hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("long")), 64 - HASH_BITS)


def _copies() -> Column:
    """How often a document enters, from its ``hash`` and its source's row of the plan."""
    return F.col("whole") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)


def _sized(docs: DataFrame) -> DataFrame:
    source = F.col("source").cast("string")
    return materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"), word_count(F.col("text").cast("string")).alias("size"), _hash(F.col("doc_id")).alias("hash")),
        "document-sizes",
    )


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row for each source: ``of`` (its name), source_size, target, whole and threshold."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = cycled_weights(sizes.select("source"), weights).withColumnRenamed("source", "of")
    sources = materialize(sizes.join(weighted, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-sources")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = materialize(
        source_targets(sources, share, most).withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets"
    )
    edges = _thresholds(sized.filter("size > 0"), targets.select("source", "left")).withColumnRenamed("source", "of")
    joined = targets.join(edges, F.col("source").eqNullSafe(F.col("of")), "left")
    return materialize(joined.select(F.col("source").alias("of"), "source_size", "target", "whole", "threshold"), "mix-plan")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id (long), text and source (strings); other columns are ignored. Sizes are
    words, 0 for null text. Sources in code point order, null last, take ``weights`` in turn and
    get targets as ``source_targets`` says. A source whose target is k times its size and a rest
    gives each document k times, and those with the smallest hashes of doc_id once more.
    Returns one row per input row: doc_id, source, size, source_size, target, copies, and taken
    (size times copies). Rows of equal doc_id are taken alike. The choice depends on ids and
    sizes alone, so reruns agree.
    """
    sized = _sized(docs)
    plan = _plan(sized, weights, share, most)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", _copies())
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as ``mix_sources`` says."""
    plan = _plan(_sized(docs), weights, share, most).select(F.struct("of", "whole", "threshold").alias("plan"))
    joined = docs.select(F.struct("*").alias("doc")).join(plan, F.col("doc.source").cast("string").eqNullSafe(F.col("plan.of")))
    counted = joined.select("doc", "plan.*", _hash(F.col("doc.doc_id")).alias("hash")).select("doc", _copies().alias("copies"))
    return counted.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
