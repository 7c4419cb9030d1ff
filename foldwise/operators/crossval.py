"""k-fold cross-validation that writes every fold's results and can resume after a stop.

Layout under the output folder, one attempt folder per fold run:

    predictions/fold=F/attempt=A/   (trip_id, label, score, prediction)
    importances/fold=F/attempt=A/   (feature, importance)
    metrics/fold=F/attempt=A/       (one row: sizes, test metrics, train AUC, gap, seconds)

The metrics row is written last and commits the attempt. A fold is complete when a metrics
row exists for it; an attempt that stopped before its metrics row is ignored by every reader
and the fold is fitted again in a new attempt, so no fold appears twice and no partial fold
is kept, and nothing has to be deleted.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from foldwise.operators import classification as cl
from foldwise.operators import curves as cu
from foldwise.operators.modeling import ForestSpec, Spec, feature_importances, fit_classifier, score_rows

log = logging.getLogger("foldwise")

METRIC_COLUMNS = [
    "fold", "n_train", "n_test", "auc_roc", "auc_pr", "f1", "mcc", "balanced_accuracy", "precision",
    "recall", "accuracy", "auc_roc_train", "gap", "seconds",
]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_attempts(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """(fold, attempt) of every committed fold; the first committed attempt wins."""
    metrics = _read_or_none(spark, f"{output_dir}/metrics")
    if metrics is None:
        return None
    return metrics.groupBy("fold").agg(F.min("attempt").alias("attempt"))


def completed_folds(spark: SparkSession, output_dir: str) -> set[int]:
    done = committed_attempts(spark, output_dir)
    return set() if done is None else {int(r["fold"]) for r in done.collect()}


def read_committed(spark: SparkSession, output_dir: str, part: str) -> DataFrame | None:
    """Rows of ``part`` (metrics, predictions or importances) from committed attempts only."""
    done = committed_attempts(spark, output_dir)
    table = _read_or_none(spark, f"{output_dir}/{part}")
    if done is None or table is None:
        return None
    return table.join(done, on=["fold", "attempt"], how="left_semi").drop("attempt")


def split_metrics(scored: DataFrame, split: str = "split") -> DataFrame:
    """Per split: rows, AUC-ROC, AUC-PR and the hard-prediction metrics, in one plan."""
    pts = cu.curve_points(scored, [split], write_counts=False)
    return (
        cu.auc_roc(pts, [split]).select(split, "auc_roc")
        .join(cu.auc_pr(pts, [split]), split, "left")
        .join(cl.binary_metrics(scored, [split]), split, "left")
        .join(scored.groupBy(split).agg(F.count(F.lit(1)).alias("rows")), split, "right")
    )


def auc_of(scored: DataFrame) -> float | None:
    """Exact AUC-ROC of a whole scored table (None without both classes)."""
    row = cu.auc_roc(cu.curve_points(scored, []), []).first()
    return None if row is None else row["auc_roc"]


def areas(scored: DataFrame) -> tuple[float | None, float | None]:
    """AUC-ROC and AUC-PR of a whole scored table; what a missing class leaves undefined is None."""
    row = split_metrics(scored.withColumn("split", F.lit("all"))).first()
    return (None, None) if row is None else (row["auc_roc"], row["auc_pr"])


def run_fold(
    spark: SparkSession, encoded: DataFrame, fold: int, spec: Spec, output_dir: str, key: str = "trip_id", given: int | None = None
) -> None:
    """Fit on the other folds, score this fold, write predictions, importances and, last,
    the metrics row that commits the attempt. ``given`` is the number of rows that the fold had
    before incomplete ones were left out, to be reported beside the rows scored."""
    attempt = f"a{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    started = time.time()
    train = encoded.filter(F.col("fold") != fold)
    test = encoded.filter(F.col("fold") == fold)
    model = fit_classifier(train, spec, key)
    fitted = time.time()
    scored_path = f"{output_dir}/predictions/fold={fold}/attempt={attempt}"
    score_rows(model, test, spec, key).write.mode("errorifexists").parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    imp = spark.createDataFrame(feature_importances(model, spec), "feature string, importance double")
    imp.coalesce(1).write.mode("errorifexists").parquet(f"{output_dir}/importances/fold={fold}/attempt={attempt}")
    both = scored.withColumn("split", F.lit("test")).unionByName(
        score_rows(model, train, spec, key).withColumn("split", F.lit("train"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_split = {r["split"]: r.asDict() for r in split_metrics(both).collect()}
    finally:
        both.unpersist()
    test_m, train_m = by_split.get("test", {}), by_split.get("train", {})
    row = {
        "n_train": int(train_m.get("rows") or 0), "n_test": int(test_m.get("rows") or 0),
        **{m: test_m.get(m) for m in ("auc_roc", "auc_pr", "f1", "mcc", "balanced_accuracy", "precision", "recall", "accuracy")},
        "auc_roc_train": train_m.get("auc_roc"),
    }
    row["gap"] = None if row["auc_roc"] is None or row["auc_roc_train"] is None else row["auc_roc_train"] - row["auc_roc"]
    row["seconds"] = float(time.time() - started)
    log.info(
        "fold %s: %s rows given, %s rows scored; fit %.1fs, evaluation %.1fs",
        fold, row["n_test"] if given is None else given, row["n_test"], fitted - started, time.time() - fitted,
    )
    schema = (
        "n_train bigint, n_test bigint, auc_roc double, auc_pr double, f1 double, mcc double, "
        "balanced_accuracy double, precision double, recall double, accuracy double, "
        "auc_roc_train double, gap double, seconds double"
    )
    cols = [c for c in METRIC_COLUMNS if c != "fold"]
    spark.createDataFrame([tuple(row.get(c) for c in cols)], schema).coalesce(1).write.mode("errorifexists").parquet(
        f"{output_dir}/metrics/fold={fold}/attempt={attempt}"
    )


def cross_validate(
    spark: SparkSession,
    encoded: DataFrame,
    output_dir: str,
    k: int = 5,
    spec: Spec = ForestSpec(),
    folds: list[int] | None = None,
    key: str = "trip_id",
    parallelism: int = 5,
    given: dict[int, int] | None = None,
) -> DataFrame:
    """Fit and score every fold not yet complete in ``output_dir`` and return the fold
    metrics table. ``encoded`` must carry ``fold`` and should be materialized.

    Up to ``parallelism`` folds are fitted at once, each as its own Spark jobs (like MLlib's
    ``CrossValidator(parallelism=...)``); every fit still sees a fixed partitioning and row
    order, so the results do not depend on it. Each fold's ``seconds`` is its own wall time.
    ``given`` holds each fold's rows before incomplete ones were left out, for the report."""
    wanted = list(range(k)) if folds is None else folds
    done = completed_folds(spark, output_dir)
    todo = [f for f in wanted if f not in done]
    for f in wanted:
        if f in done:
            log.info("fold %s already complete, kept", f)
    if parallelism > 1 and len(todo) > 1:
        with ThreadPoolExecutor(max_workers=min(parallelism, len(todo))) as pool:
            for future in [pool.submit(run_fold, spark, encoded, f, spec, output_dir, key, (given or {}).get(f)) for f in todo]:
                future.result()
    else:
        for f in todo:
            run_fold(spark, encoded, f, spec, output_dir, key, (given or {}).get(f))
    metrics = read_committed(spark, output_dir, "metrics")
    return metrics.select(*METRIC_COLUMNS)
