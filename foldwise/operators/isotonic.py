"""Scores corrected to probabilities: isotonic regression of labels on scores, spread over tasks.

The best non-decreasing function pools neighbouring scores wherever a lower score has the higher
positive rate. Pooling within bands of scores first and then pooling what the bands leave gives the same
blocks as pooling all at once, so each task only ever reads a band of a group or the blocks of all
its bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.ranking import unit_interval_bucket

#: Bands of the first, second and last round of pooling.
ROUNDS = (1024, 32, 1)


def _pooled(keys: int):
    """Blocks of non-decreasing positive rate from rows (keys..., low, high, n, positives) in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, blocks = None, []

        def closed(schema: pa.Schema) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*group, *b), strict=True)) for b in blocks], schema)

        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:keys] != group:
                    if blocks:
                        yield closed(schema)
                    group, blocks = row[:keys], []
                low, high, n, positives = row[keys:]
                while blocks and blocks[-1][3] * n >= positives * blocks[-1][2]:
                    low, _, before, more = blocks.pop()
                    n, positives = n + before, positives + more
                blocks.append((low, high, n, positives))
        if blocks:
            yield closed(schema)

    return run


def isotonic_blocks(counts: DataFrame, by: list[str]) -> DataFrame:
    """(by..., low, high, n, positives): scores from low to high share the rate positives / n.

    ``counts`` has one row per group and distinct score: by..., score, n, positives (longs)."""
    blocks = counts.select(*by, F.col("score").alias("low"), F.col("score").alias("high"), "n", "positives")
    for bands in ROUNDS:
        keyed = blocks.withColumn("__band", unit_interval_bucket("low", bands)).select(*by, "__band", "low", "high", "n", "positives")
        pooled = keyed.repartition(*by, "__band").sortWithinPartitions(*by, "__band", "low").mapInArrow(_pooled(len(by) + 1), keyed.schema)
        blocks = pooled.drop("__band")
    return blocks


def _lines(blocks: DataFrame, by: list[str]) -> DataFrame:
    """The function as lines from (x0, y0) to (x1, y1): level over each block, then on to the next."""
    rate = F.col("positives") / F.col("n")
    after = Window.partitionBy(*by).orderBy("low")
    first = F.lag("low").over(after).isNull()
    points = blocks.select(*by, "low", "high", rate.alias("y"), F.lead("low").over(after).alias("next"), F.lead(rate).over(after).alias("next_y"), first.alias("first"))

    def line(x0, y0, x1, y1):
        return F.struct(x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1"))

    low, high, y = F.col("low"), F.col("high"), F.col("y")
    level = line(F.when(F.col("first"), F.lit(float("-inf"))).otherwise(low), y, high, y)
    onward = line(high, y, F.coalesce("next", F.lit(float("inf"))), F.coalesce("next_y", y))
    return points.select(*by, F.explode(F.array(level, onward)).alias("line"))


def isotonic_values(scores: DataFrame, blocks: DataFrame, by: list[str], bands: int = ROUNDS[0]) -> DataFrame:
    """``calibrated`` for each row (by..., score) of distinct scores; groups without blocks are left out.

    Between blocks the function runs linearly, beyond them it keeps its end values. Each line also
    stands at the start of every band that it reaches, so bands are searched apart."""
    lines = _lines(blocks, by).select(*by, "line", F.explode(F.sequence(unit_interval_bucket(F.col("line.x0"), bands), unit_interval_bucket(F.col("line.x1"), bands))).alias("__band"))
    both = lines.select(*by, "__band", F.col("line.x0").alias("at"), F.lit(0).alias("asks"), "line").unionByName(
        scores.select(*by, unit_interval_bucket("score", bands).alias("__band"), F.col("score").alias("at"), F.lit(1).alias("asks"), F.lit(None).cast(lines.schema["line"].dataType).alias("line"))
    )
    # A level line and the one after it may start at the same score; both give it the same value.
    latest = F.last("line", ignorenulls=True).over(Window.partitionBy(*by, "__band").orderBy("at", "asks", "line.x1"))
    x0, y0, x1, y1 = (F.col(f"__line.{c}") for c in ("x0", "y0", "x1", "y1"))
    value = F.when(y0 == y1, y0).otherwise(F.least(y1, y0 + (y1 - y0) * (F.col("at") - x0) / (x1 - x0)))
    return both.withColumn("__line", latest).filter("asks = 1 and __line is not null").select(*by, F.col("at").alias("score"), value.alias("calibrated"))
