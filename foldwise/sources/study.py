"""Readers for the model-evaluation study store.

The store is append-only and re-delivers rows. Each table has a natural key whose equal rows
are copies, so exact repeats are removed by a keyed ``dropDuplicates``, which shuffles on the
key alone instead of on every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Natural keys: rows equal on these columns are copies of one another.
PREDICTION_KEY = ["pred_id"]
FOLD_METRIC_KEY = ["run_id", "fold"]
IMPORTANCE_KEY = ["run_id", "fold", "feature"]
SCORED_ROW_KEY = ["run_id", "row_ref"]

# Logged test metrics of a fold, in reporting order.
TEST_METRICS = ["auc_roc", "auc_pr", "f1", "mcc", "balanced_accuracy", "precision", "recall", "accuracy"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def distinct_predictions(df: DataFrame) -> DataFrame:
    """Out-of-fold predictions with re-delivered copies counted once."""
    return df.dropDuplicates(PREDICTION_KEY)


def distinct_fold_metrics(df: DataFrame) -> DataFrame:
    """Logged fold metrics with repeated rows counted once."""
    return df.dropDuplicates(FOLD_METRIC_KEY)


def distinct_importances(df: DataFrame) -> DataFrame:
    """Fold importances with repeated rows counted once."""
    return df.dropDuplicates(IMPORTANCE_KEY)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_predictions(read_table(spark, data_dir, "oof_predictions"))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_fold_metrics(read_table(spark, data_dir, "cv_fold_metrics"))


def importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_importances(read_table(spark, data_dir, "fold_importances"))


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is known of the rows that stored predictions scored, repeated rows counted once."""
    return read_table(spark, data_dir, "scored_rows").dropDuplicates(SCORED_ROW_KEY)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")
