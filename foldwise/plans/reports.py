"""Composite jobs: every diagnostic of a study store in one job, and the whole tip study
from raw trips to the final comparison with the majority baseline."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import classification as cl
from foldwise.operators import crossval as cv
from foldwise.operators import curves as cu
from foldwise.operators import folds as fo
from foldwise.operators import modeling as mo
from foldwise.operators import sampling as sa
from foldwise.operators import summaries as su
from foldwise.operators.tables import attach
from foldwise.plans import modeling, trips
from foldwise.storage import materialize, publish
from foldwise.session import new_output_dir
from foldwise.sources import study as st

log = logging.getLogger("foldwise")


def write_diagnostics(scored: DataFrame, by: list[str], fold: str, out: str, parallelism: int = 4) -> dict[str, DataFrame]:
    """Curves, areas, hard metrics, calibration, threshold sweep, gain and baseline of a
    scored table, each written as its own table under ``out``. ``scored`` should be
    materialized: every diagnostic reads it. The tables are independent, so up to
    ``parallelism`` of them are written at once as separate Spark jobs."""
    keys = by + [fold]
    pts = materialize(cu.curve_points(scored, keys))
    pooled = materialize(cu.curve_points(scored, by))
    sweep = cl.threshold_sweep(scored, by)
    tables = {
        "auc_roc_by_fold": cu.auc_roc(pts, keys),
        "auc_pr_by_fold": cu.auc_pr(pts, keys),
        "average_precision": cu.average_precision(pts, keys),
        "binary_metrics_by_fold": cl.binary_metrics(scored, keys),
        "roc_curve": cu.roc_curve(pts, keys),
        "pr_curve": cu.pr_curve(pts, keys),
        "mean_roc_band": cu.mean_roc_band(pts, by, fold),
        "calibration_curve": cu.calibration_curve(scored, by, 10),
        "threshold_sweep": sweep,
        "best_threshold": cl.best_threshold(sweep, by),
        "gain_curve": cu.gain_curve(pooled, by),
        "confusion_matrix": cl.confusion_matrix(scored, by),
        "per_class_report": cl.per_class_report(scored, by),
        "trivial_baseline": cl.trivial_baseline(scored, by),
        "pooled_auc": cu.auc_roc(pooled, by),
        "pooled_auc_pr": cu.auc_pr(pooled, by),
    }
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(publish, df, name, f"{out}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def evaluation_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All diagnostics of the stored out-of-fold predictions and logged fold metrics,
    written under ``output_dir``; returns one summary row per run with predictions.

    Predictions are de-duplicated once and checkpointed, so the many diagnostics share one
    shuffle of the raw table."""
    out = output_dir or new_output_dir(spark, "evaluation_report")
    runs = st.model_runs(spark, data_dir)
    preds = materialize(st.predictions(spark, data_dir).select("run_id", "fold", "label", "score", "prediction"))
    written = write_diagnostics(preds, ["run_id"], "fold", out)
    logged = materialize(st.fold_metrics(spark, data_dir))
    long = su.to_long(logged, ["run_id", "fold"], st.TEST_METRICS)
    publish(su.metric_summary(long, ["run_id", "metric"]), "metric_summary", f"{out}/metric_summary")
    publish(su.overfit_gap(logged), "overfit_gap", f"{out}/overfit_gap")
    publish(su.best_fold(logged), "best_fold", f"{out}/best_fold")
    publish(su.run_leaderboard(logged, runs), "run_leaderboard", f"{out}/run_leaderboard")
    calib = written["calibration_curve"].groupBy("run_id").agg(
        (F.sum(F.col("n") * F.abs(F.col("mean_score") - F.col("positive_rate"))) / F.sum("n")).alias("calibration_error")
    )
    folds = written["auc_roc_by_fold"].groupBy("run_id").agg(
        F.avg("auc_roc").alias("mean_fold_auc_roc"), F.stddev_samp("auc_roc").alias("std_fold_auc_roc")
    )
    pooled_pr = written["pooled_auc_pr"]
    return (
        written["trivial_baseline"].select("run_id", "prevalence", F.col("accuracy").alias("baseline_accuracy"))
        .join(written["pooled_auc"].select("run_id", F.col("auc_roc").alias("pooled_auc_roc")), "run_id", "left")
        .join(pooled_pr.select("run_id", F.col("auc_pr").alias("pooled_auc_pr")), "run_id", "left")
        .join(folds, "run_id", "left")
        .join(written["best_threshold"], "run_id", "left")
        .join(calib, "run_id", "left")
        .join(runs.select("run_id", "model_kind", "k_folds"), "run_id", "left")
        .select(
            "run_id", "model_kind", "k_folds", "prevalence", "baseline_accuracy", "pooled_auc_roc", "pooled_auc_pr",
            "mean_fold_auc_roc", "std_fold_auc_roc", "best_threshold", "best_f1", "f1_at_half", "calibration_error",
        )
    )


def tip_study_end_to_end(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole study: clean trips, stratified sample, supervised set, folds, five forest
    fits, learning curve and every diagnostic, each written under ``output_dir``. Returns the
    final table: each test metric's mean, spread and 95% interval over folds beside the
    majority baseline."""
    out = output_dir or new_output_dir(spark, "tip_study")
    clean = publish(trips.clean_trips(spark, data_dir), "clean_trips", f"{out}/clean_trips")
    counts = trips.pickup_counts(clean)
    sample = publish(trips.stratified_sample(clean, counts=counts), "sample", f"{out}/sample")
    publish(
        sa.representativeness(trips.sizes_from_counts(counts), sa.stratum_sizes(sample, trips.STRATA, "n_sample"), trips.STRATA),
        "representativeness", f"{out}/representativeness",
    )
    supervised = publish(trips.supervised_from_sample(sample), "supervised", f"{out}/supervised")
    folded = publish(fo.assign_folds(supervised, trips.STRATA, "label", trips.FOLDS, trips.FOLD_SEED), "folded", f"{out}/folded")
    audit = fo.audit_folds(supervised, folded, trips.FOLDS).first()
    if not (audit["sums_match"] and audit["ids_complete"]):
        raise AssertionError(f"fold audit failed: {audit.asDict()}")
    spec = modeling.SPEC
    encoded = materialize(
        mo.complete_rows(folded, spec.numeric).select("trip_id", "fold", spec.label, *spec.numeric, *spec.categorical)
    )
    metrics = cv.cross_validate(spark, encoded, f"{out}/cross_validation", k=trips.FOLDS, spec=spec)
    preds = materialize(cv.read_committed(spark, f"{out}/cross_validation", "predictions"), "study_predictions")
    write_diagnostics(preds, [], "fold", f"{out}/diagnostics")
    importances = cv.read_committed(spark, f"{out}/cross_validation", "importances")
    publish(su.top_features(su.importance_stability(importances, []), 12, []), "top_features", f"{out}/top_features")
    publish(modeling.learning_curve_from(encoded), "learning_curve", f"{out}/learning_curve")
    summary = su.metric_summary(su.to_long(metrics, ["fold"], st.TEST_METRICS), ["metric"])
    baseline = cl.trivial_baseline(preds, []).select(
        F.col("auc_roc").alias("b_auc_roc"), F.col("auc_pr").alias("b_auc_pr"), F.col("accuracy").alias("b_accuracy")
    )
    ref = (
        F.when(F.col("metric") == "auc_roc", F.col("b_auc_roc"))
        .when(F.col("metric") == "auc_pr", F.col("b_auc_pr"))
        .when(F.col("metric") == "accuracy", F.col("b_accuracy"))
    )
    return attach(summary, baseline, [], ["b_auc_roc", "b_auc_pr", "b_accuracy"], how="left").select(
        "metric", "n", "mean", "std", "cv_pct", "ci_low", "ci_high", ref.alias("baseline"), (F.col("mean") - ref).alias("gain")
    )
