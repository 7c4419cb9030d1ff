"""Streaming views of the study store: confusion counts as predictions arrive and metric
summaries as fold results are logged. Re-delivered rows are remembered in the state store
(keyed on the table's natural key) and counted once, in the same or any later batch.

The de-duplication state grows with the number of distinct keys; on a cluster use the
RocksDB state store provider so that state lives on local disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import summaries as su
from foldwise.sources import study as st
from foldwise.streaming.snapshots import latest_snapshot, start_snapshots
from foldwise.streaming.trips import layout_stream


def prediction_confusion(predictions: DataFrame) -> DataFrame:
    """Streaming tp, fp, fn, tn per run and fold, each pred_id counted once."""
    y, p = F.col("label"), F.col("prediction")
    return (
        predictions.dropDuplicates(st.PREDICTION_KEY)
        .filter(p.isNotNull())
        .groupBy("run_id", "fold")
        .agg(
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y != 1) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p != 1)).alias("fn"),
            F.count_if((y != 1) & (p != 1)).alias("tn"),
        )
    )


def run_prediction_confusion(
    spark: SparkSession, folder: str, file_glob: str, snapshot_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = layout_stream(spark, folder, file_glob, files_per_batch)
    start_snapshots(prediction_confusion(stream), snapshot_dir, checkpoint).awaitTermination()
    return latest_snapshot(spark, snapshot_dir, ["run_id", "fold"]).select("run_id", "fold", "tp", "fp", "fn", "tn")


def fold_metric_moments(metrics: DataFrame) -> DataFrame:
    """Streaming count, mean, sample std, min and max of each test metric per run."""
    long = su.to_long(metrics.dropDuplicates(st.FOLD_METRIC_KEY), ["run_id", "fold"], st.TEST_METRICS)
    v = F.col("value")
    return long.filter(v.isNotNull()).groupBy("run_id", "metric").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
    )


def finish_summary(moments: DataFrame) -> DataFrame:
    """CV% and the 95% t-interval from the running moments, as in the batch summary."""
    from foldwise.functions.expressions import ratio_or_null, t_critical_975

    std = F.when(F.col("n") >= 2, F.col("std"))
    half = t_critical_975(F.col("n") - 1) * std / F.sqrt(F.col("n").cast("double"))
    return moments.select(
        "run_id", "metric", F.col("n").cast("long").alias("n"), "mean", std.alias("std"), "min", "max",
        (100.0 * ratio_or_null(std, F.col("mean"))).alias("cv_pct"),
        (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"),
    )


def run_fold_metric_summary(
    spark: SparkSession, folder: str, file_glob: str, snapshot_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = layout_stream(spark, folder, file_glob, files_per_batch)
    start_snapshots(fold_metric_moments(stream), snapshot_dir, checkpoint).awaitTermination()
    return finish_summary(latest_snapshot(spark, snapshot_dir, ["run_id", "metric"]))
