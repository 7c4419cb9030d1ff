"""Exactly-once snapshots of a complete-mode streaming aggregate.

``foreachBatch`` appends each micro-batch's complete result tagged with its epoch and the
number of rows it holds. A retried epoch may append its (identical) rows twice; a write cut
short leaves fewer rows than announced. Readers therefore take the latest epoch whose
distinct keys match its announced size, which makes the sink exactly-once without ever
deleting files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "__epoch"
SIZE = "__size"


def snapshot_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        size = batch.agg(F.count(F.lit(1))).scalar()
        batch.withColumn(EPOCH, F.lit(epoch_id).cast("long")).withColumn(SIZE, size.cast("long")).write.mode("append").parquet(path)

    return write


def start_snapshots(aggregate: DataFrame, path: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run a complete-mode aggregate into snapshot files under ``path``."""
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(snapshot_writer(path)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_snapshot(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows of the latest complete epoch, each key once."""
    snaps = spark.read.parquet(path)
    per_epoch = snaps.groupBy(EPOCH).agg(
        F.first(SIZE).alias("__announced"), F.count_distinct(*[F.col(k) for k in keys]).alias("__keys")
        if keys else F.count(F.lit(1)).alias("__keys"),
    ).filter(F.col("__keys") >= F.col("__announced"))
    best = per_epoch.agg(F.max(EPOCH)).scalar()
    latest = snaps.filter(F.col(EPOCH) == best)
    return latest.dropDuplicates(keys).drop(EPOCH, SIZE)
