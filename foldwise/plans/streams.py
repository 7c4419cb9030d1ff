"""Streaming jobs over the folder holding the input tables: each table file is read as a
stream until everything available is processed, then the final state is returned.

A table may be one file or a folder of part files. With ``output_dir``, results and progress are
kept there, and a later call with the same folder goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.session import new_output_dir
from foldwise.streaming import study as sst
from foldwise.streaming import trips as stt


def stream_clean_trips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean and stratify trip files as they arrive, appending to the clean trip table."""
    base = output_dir or new_output_dir(spark, "stream_clean_trips")
    return stt.run_clean_trips(spark, stt.feed_sources(data_dir), f"{base}/table", f"{base}/checkpoint")


def stream_stratum_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running row count and share per stratum of clean trips."""
    base = output_dir or new_output_dir(spark, "stream_stratum_counts")
    return stt.run_stratum_counts(spark, stt.feed_sources(data_dir), f"{base}/snapshots", f"{base}/checkpoint")


def stream_prediction_confusion(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Confusion counts per run and fold as predictions arrive, each pred_id once."""
    base = output_dir or new_output_dir(spark, "stream_prediction_confusion")
    return sst.run_prediction_confusion(spark, f"{data_dir}/oof_predictions.parquet*", "*.parquet", f"{base}/snapshots", f"{base}/checkpoint")


def stream_fold_metric_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each run's metric summary, kept current as fold results are logged."""
    base = output_dir or new_output_dir(spark, "stream_fold_metric_summary")
    return sst.run_fold_metric_summary(spark, f"{data_dir}/cv_fold_metrics.parquet*", "*.parquet", f"{base}/snapshots", f"{base}/checkpoint")
