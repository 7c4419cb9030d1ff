"""Jobs over a model-evaluation study store: out-of-fold predictions, logged fold metrics,
fold importances and the runs that produced them.

Every job takes the folder holding ``oof_predictions``, ``cv_fold_metrics``,
``fold_importances`` and ``model_runs``. Re-delivered rows are counted once throughout.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.expressions import ratio_or_zero
from foldwise.operators import classification as cl
from foldwise.operators import curves as cu
from foldwise.operators import summaries as su
from foldwise.operators.isotonic import isotonic_blocks, isotonic_values
from foldwise.operators.quantiles import approx_quantiles
from foldwise.sources import study as st
from foldwise.storage import materialize, publish

log = logging.getLogger("foldwise")

RUN = ["run_id"]
RUN_FOLD = ["run_id", "fold"]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
ALL_LOGGED = st.TEST_METRICS + ["auc_roc_train"]


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.predictions(spark, data_dir).select("pred_id", "run_id", "fold", "label", "score", "prediction")


def _preds_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated predictions written once, for jobs that read them from several branches."""
    return materialize(_preds(spark, data_dir), "distinct_predictions")


# ---------------------------------------------------------------- hard-prediction metrics


def binary_metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and hard-prediction metrics per run and fold."""
    return cl.binary_metrics(_preds(spark, data_dir), RUN_FOLD).select(
        *RUN_FOLD, "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "specificity", "f1", "balanced_accuracy", "mcc"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix per run pooled over folds, as counts and shares of the actual class."""
    return cl.confusion_matrix(_preds(spark, data_dir), RUN)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 with each class as positive, per run pooled over folds."""
    return cl.per_class_report(_preds(spark, data_dir), RUN)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and MCC per run at thresholds 0.05, 0.075, ..., 0.95."""
    return cl.threshold_sweep(_preds(spark, data_dir), RUN)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold of best F1 per run beside F1 at 0.5."""
    return cl.best_threshold(cl.threshold_sweep(_preds(spark, data_dir), RUN), RUN)


def choose_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's cheapest threshold where a missed positive costs 0.25, 1 or 4 false alarms."""
    return cl.cost_threshold(_preds(spark, data_dir), [0.25, 1.0, 4.0])


def trivial_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-class baseline per run (rows with a null score included)."""
    return cl.trivial_baseline(_preds(spark, data_dir), RUN)


# ---------------------------------------------------------------- ranking metrics and curves


def score_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running true and false positives per run and fold by descending score."""
    pts = cu.curve_points(_preds(spark, data_dir), RUN_FOLD)
    return pts.select(*RUN_FOLD, "score", "n_pos", "n_neg", "cum_tp", "cum_fp")


def auc_roc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC-ROC (ties count one half) per run and fold."""
    return cu.auc_roc(cu.curve_points(_preds(spark, data_dir), RUN_FOLD), RUN_FOLD)


def auc_pr_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid AUC-PR per run and fold."""
    return cu.auc_pr(cu.curve_points(_preds(spark, data_dir), RUN_FOLD), RUN_FOLD)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-rule average precision per run and fold."""
    return cu.average_precision(cu.curve_points(_preds(spark, data_dir), RUN_FOLD), RUN_FOLD)


def binned_auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC-ROC per run and fold from at most 1,000 merged score bins."""
    return cu.binned_auc_roc(cu.curve_points(_preds(spark, data_dir), RUN_FOLD), RUN_FOLD, 1000)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per run and fold: the origin, then one per distinct score."""
    return cu.roc_curve(cu.curve_points(_preds(spark, data_dir), RUN_FOLD), RUN_FOLD)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per run and fold, one per distinct score."""
    return cu.pr_curve(cu.curve_points(_preds(spark, data_dir), RUN_FOLD), RUN_FOLD)


def mean_roc_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC over each run's folds on 200 FPR points, with a one-std band and AUC spread."""
    return cu.mean_roc_band(cu.curve_points(_preds(spark, data_dir), RUN_FOLD), RUN, "fold", 200)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-frequency score bins per run: mean score and observed positive rate."""
    return cu.calibration_curve(_preds(spark, data_dir), RUN, 10)


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gain per run, best scores first."""
    return cu.gain_curve(cu.curve_points(_preds(spark, data_dir), RUN), RUN)


def pooled_vs_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC-ROC over each run's pooled predictions against the mean of its per-fold AUCs."""
    preds = _preds_once(spark, data_dir)
    pooled = cu.auc_roc(cu.curve_points(preds, RUN), RUN).select("run_id", F.col("auc_roc").alias("pooled_auc"))
    per_fold = cu.auc_roc(cu.curve_points(preds, RUN_FOLD), RUN_FOLD).groupBy("run_id").agg(
        F.avg("auc_roc").alias("mean_fold_auc")
    )
    return pooled.join(per_fold, on="run_id", how="left").withColumn(
        "diff", F.col("pooled_auc") - F.col("mean_fold_auc")
    )


def score_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of scores per run and true class on 200 points."""
    preds = _preds(spark, data_dir)
    return cu.kernel_density(preds, ["run_id", "label"], "score", 200, cut=3.0)


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score deciles per run (rank error at most 0.001 n) from a mergeable sketch."""
    return approx_quantiles(_preds(spark, data_dir), RUN, "score", DECILES, accuracy=10000)


def fold_metrics_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold test metric table of each run, rebuilt from its stored predictions."""
    return _fold_metrics(_preds_once(spark, data_dir))


def _fold_metrics(preds: DataFrame) -> DataFrame:
    pts = cu.curve_points(preds, RUN_FOLD)
    hard = cl.binary_metrics(preds, RUN_FOLD).select(
        *RUN_FOLD, "f1", "mcc", "balanced_accuracy", "precision", "recall", "accuracy"
    )
    keys = preds.select(*RUN_FOLD).distinct()
    return (
        keys.join(cu.auc_roc(pts, RUN_FOLD).select(*RUN_FOLD, "auc_roc"), on=RUN_FOLD, how="left")
        .join(cu.auc_pr(pts, RUN_FOLD), on=RUN_FOLD, how="left")
        .join(hard, on=RUN_FOLD, how="left")
        .select(*RUN_FOLD, *st.TEST_METRICS)
    )


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and gain over the majority baseline of each run's fold metrics."""
    preds = _preds_once(spark, data_dir)
    long = su.to_long(_fold_metrics(preds), RUN_FOLD, st.TEST_METRICS)
    return su.compare_to_baseline(long, cl.trivial_baseline(preds, RUN), RUN)


def prediction_fold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: folds complete against its k, fold sizes and spread of the class balance."""
    preds = _preds(spark, data_dir)
    per_fold = preds.groupBy(*RUN_FOLD).agg(F.count(F.lit(1)).alias("__n"), F.avg(F.col("label").cast("double")).alias("__rate"))
    per_run = per_fold.groupBy("run_id").agg(
        F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("folds_present"),
        F.min("fold").alias("__min"), F.max("fold").alias("__max"),
        F.min("__n").cast("long").alias("min_fold_rows"), F.max("__n").cast("long").alias("max_fold_rows"),
        (F.max("__rate") - F.min("__rate")).alias("prevalence_spread"),
    )
    runs = st.model_runs(spark, data_dir).select("run_id", "k_folds")
    complete = (F.col("folds_present") == F.col("k_folds")) & (F.col("__min") == 0) & (F.col("__max") == F.col("k_folds") - 1)
    return per_run.join(runs, on="run_id", how="left").select(
        "run_id", "k_folds", "rows", "folds_present", F.coalesce(complete, F.lit(False)).alias("complete"),
        "min_fold_rows", "max_fold_rows", "prevalence_spread",
    )


# ---------------------------------------------------------------- logged fold metrics


def _logged(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.fold_metrics(spark, data_dir)


def fold_metric_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged fold metrics, one row per run, fold and metric (train AUC included)."""
    return su.to_long(_logged(spark, data_dir), RUN_FOLD, ALL_LOGGED)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, CV% and 95% t-interval of each metric over a run's folds."""
    long = su.to_long(_logged(spark, data_dir), RUN_FOLD, st.TEST_METRICS)
    return su.metric_summary(long, ["run_id", "metric"])


def metric_fold_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric x fold matrix per run, folds 0..9 as columns."""
    long = su.to_long(_logged(spark, data_dir), RUN_FOLD, st.TEST_METRICS)
    return su.to_wide(long, ["run_id", "metric"], "fold", "value", list(range(10)), prefix="fold_")


def metric_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of each metric over all folds of all runs, per model kind."""
    kinds = st.model_runs(spark, data_dir).select("run_id", "model_kind")
    long = su.to_long(_logged(spark, data_dir).join(kinds, on="run_id", how="inner"), ["model_kind", "run_id", "fold"], st.TEST_METRICS)
    return su.box_summary(long, ["model_kind", "metric"]).select(
        "model_kind", "metric", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def metric_density_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each metric per model kind between its minimum and maximum."""
    kinds = st.model_runs(spark, data_dir).select("run_id", "model_kind")
    long = su.to_long(_logged(spark, data_dir).join(kinds, on="run_id", how="inner"), ["model_kind", "run_id", "fold"], st.TEST_METRICS)
    return cu.kernel_density(long, ["model_kind", "metric"], "value", 200, cut=0.0)


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed train-minus-test AUC per run and fold, with the run's mean gap."""
    return su.overfit_gap(_logged(spark, data_dir))


def best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fold of each run with the highest AUC-PR minus absolute gap."""
    return su.best_fold(_logged(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by mean AUC-PR with their settings."""
    return su.run_leaderboard(_logged(spark, data_dir), st.model_runs(spark, data_dir))


def most_stable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by how consistent AUC-PR is across folds (CV% ascending)."""
    long = su.to_long(_logged(spark, data_dir).select("run_id", "fold", "auc_pr"), RUN_FOLD, ["auc_pr"])
    summary = su.metric_summary(long, ["run_id"])
    return su.most_stable_runs(summary, st.model_runs(spark, data_dir))


def fold_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit-and-score time per run: total, mean and slowest fold."""
    return su.fold_time_summary(_logged(spark, data_dir), st.model_runs(spark, data_dir))


# ---------------------------------------------------------------- importances


def importance_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each feature's importance across a run's folds."""
    return su.importance_stability(st.importances(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features of highest mean importance per run."""
    return su.top_features(su.importance_stability(st.importances(spark, data_dir)), 12)


def importance_by_model_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average importance of each feature over all runs and folds of each model kind."""
    return su.importance_by_kind(st.importances(spark, data_dir), st.model_runs(spark, data_dir))


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and maximum calibration error per run over the ten-bin reliability table:
    the row-weighted and the largest gap between mean score and observed positive rate."""
    bins = cu.calibration_curve(_preds(spark, data_dir), RUN, 10)
    gap = F.abs(F.col("mean_score") - F.col("positive_rate"))
    return bins.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("bins"),
        (F.sum(F.col("n") * gap) / F.sum("n")).alias("ece"), F.max(gap).alias("mce"),
    )


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift per run and score decile: the decile's positive rate over the run's prevalence.
    Deciles are the equal-frequency score bins of the reliability table, decile 1 holding the
    highest scores."""
    preds = _preds_once(spark, data_dir)
    bins = cu.calibration_curve(preds, RUN, 10)
    prevalence = preds.filter(F.col("score").isNotNull()).groupBy("run_id").agg(F.avg(F.col("label").cast("double")).alias("__prev"))
    return bins.join(prevalence, on="run_id").select(
        "run_id", (F.lit(10) - F.col("bin")).cast("int").alias("decile"), "n", "positive_rate",
        F.when(F.col("__prev") > 0, F.col("positive_rate") / F.col("__prev")).alias("lift"),
    )


# ---------------------------------------------------------------- what runs have stored


def find_incomplete_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds whose stored results are missing or incomplete, to rerun them before runs are compared.

    Each run names the artifacts it keeps. ``n_rows`` counts a fold's rows of one; ``n_lacking`` its
    predictions without score or class, its null metrics, or the run's features without an importance
    (null where the fold has no rows at all)."""
    runs = st.model_runs(spark, data_dir).filter("k_folds > 0").select("run_id", "k_folds", "artifacts", "features").distinct()
    expected = (
        runs.withColumn("artifact", F.explode(F.array_distinct("artifacts")))
        .filter(F.col("artifact").isin("predictions", "metrics", "importances"))
        .select("run_id", "artifact", "features", F.explode(F.sequence(F.lit(0), F.col("k_folds") - 1)).alias("fold"))
    )

    def stored(rows: DataFrame, artifact: str, nulls, names=F.lit(None).cast("array<string>")) -> DataFrame:
        found = [F.count("*").alias("n_rows"), F.sum(nulls).alias("nulls"), names.alias("names")]
        return rows.groupBy(*RUN_FOLD).agg(*found).withColumn("artifact", F.lit(artifact))

    no_result = F.col("score").isNull() | F.col("prediction").isNull()
    null_metrics = sum((F.col(c).isNull().cast("int") for c in ALL_LOGGED), F.lit(0))
    found = (
        stored(_preds(spark, data_dir), "predictions", no_result.cast("int"))
        .unionByName(stored(st.fold_metrics(spark, data_dir), "metrics", null_metrics))
        .unionByName(stored(st.importances(spark, data_dir), "importances", F.lit(0), F.collect_set("feature")))
    )
    absent = F.size(F.array_except(F.array_compact(F.coalesce("features", F.array().cast("array<string>"))), "names"))
    lacking = F.when(F.col("artifact") == "importances", absent).otherwise(F.col("nulls")).cast("long")
    return (
        expected.join(found, ["run_id", "fold", "artifact"], "left")
        .select("run_id", "artifact", "fold", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.when(F.col("n_rows") > 0, lacking).alias("n_lacking"))
        .filter("n_rows = 0 or n_lacking > 0")
    )


# ---------------------------------------------------------------- where and how far results move


def fold_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each run's per-fold mean score and AUC-ROC, to tell unstable models from unstable folds."""
    points = cu.curve_points(_preds(spark, data_dir), RUN_FOLD)
    rows = F.col("n_pos") + F.col("n_neg")
    means = points.groupBy(*RUN_FOLD).agg((F.sum(F.col("score") * rows) / F.sum(rows)).alias("score"))
    folds = means.join(cu.auc_roc(points, RUN_FOLD).select(*RUN_FOLD, F.col("auc_roc").alias("auc")), RUN_FOLD)
    spread = [
        f(c).alias(f"{c}_{name}")
        for c in ("score", "auc")
        for name, f in (("mean", F.avg), ("std", F.stddev_samp), ("range", lambda c: F.max(c) - F.min(c)))
    ]
    return folds.groupBy(*RUN).agg(F.count("*").alias("n_folds"), *spread)


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each run's model errs: its metrics by stratum, pickup month and pickup hour.

    Predictions of rows of which nothing is known form the slice null of each dimension."""
    scored = st.predictions(spark, data_dir).select("run_id", "row_ref", "label", "score", "prediction")
    dimensions = ["stratum", "pickup_month", "pickup_hour"]
    known = st.scored_rows(spark, data_dir).select("run_id", "row_ref", *dimensions)
    # A null slice joins as an empty array, since null equals nothing in a join.
    value = [F.struct(F.lit(d).alias("dimension"), F.array_compact(F.array(F.col(d).cast("string"))).alias("slice")) for d in dimensions]
    sliced = scored.join(known, ["run_id", "row_ref"], "left").select("run_id", "label", "score", "prediction", F.explode(F.array(*value)).alias("of"))
    by = ["run_id", "dimension", "slice"]
    counts = materialize(
        sliced.groupBy("run_id", "of.dimension", "of.slice", "score", "prediction")
        .agg(F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") != 1).alias("n_neg")),
        "slice_counts",
    )
    points = cu.points_of_counts(counts.filter("score is not null").groupBy(*by, "score").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")), by)
    hits, misses, rejections, alarms = (
        F.coalesce(F.sum(F.when(F.col("prediction") == p, F.col(c))), F.lit(0)) for p, c in ((1, "n_pos"), (0, "n_pos"), (0, "n_neg"), (1, "n_neg"))
    )
    n = F.sum(F.col("n_pos") + F.col("n_neg"))
    metrics = counts.groupBy(*by).agg(
        n.alias("n"), (F.sum("n_pos") / n).alias("prevalence"),
        ratio_or_zero(hits, hits + misses).alias("recall"), ratio_or_zero(rejections, rejections + alarms).alias("specificity"),
    )
    return metrics.join(cu.auc_roc(points, by).select(*by, "auc_roc"), by, "left").select(
        "run_id", "dimension", F.get("slice", F.lit(0)).alias("value"), "n", "prevalence", "recall", "specificity", "auc_roc"
    )


def rerun_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each metric moves between runs of equal settings, beside how far it moves between folds.

    Runs are repeats of each other if all settings but the seed are equal, the order of features included."""
    params = ["min_instances_per_node", "subsampling_rate", "feature_subset"]
    settings = ["model_kind", "num_trees", "max_depth", "k_folds", "train_rows", "features", *params]
    runs = st.model_runs(spark, data_dir).select("run_id", *settings[:-3], *(F.col(f"params.{p}").alias(p) for p in params))
    long = su.to_long(st.fold_metrics(spark, data_dir), RUN_FOLD, st.TEST_METRICS).filter("value is not null")
    means = long.groupBy("run_id", "metric").agg(F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
    repeats = means.join(runs, "run_id").groupBy(*settings, "metric").agg(
        F.min("run_id").alias("first_run_id"), F.count("*").alias("n_runs"), F.avg("mean").alias("mean"),
        F.stddev_samp("mean").alias("between_std"), F.sqrt(F.avg("variance")).alias("within_std"),
    )
    return repeats.filter("n_runs > 1").select("first_run_id", "metric", "n_runs", "mean", "between_std", "within_std")


def recalibrate_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Correct each run's scores to match observed positive rates, learned on its other folds.

    Writes the recalibrated predictions and, beside them, each run's mean squared difference between
    label and score before and after."""
    scored = _preds(spark, data_dir).filter("score is not null").select("pred_id", *RUN_FOLD, "label", "score")
    scored = materialize(scored, "distinct_predictions")
    calibrated = publish(recalibrated(scored), "recalibrated_predictions", output_dir)
    before, after = (F.avg(F.pow(F.col("label") - F.col(c), 2)) for c in ("score", "calibrated"))
    publish(calibrated.groupBy("run_id").agg(before.alias("before"), after.alias("after")), "recalibration_errors", output_dir and f"{output_dir}_errors")
    return calibrated


def recalibrated(scored: DataFrame) -> DataFrame:
    """``scored`` (run_id, fold, label, score and others; no null score) with ``calibrated``: the
    non-decreasing function of the score that fits the labels of the run's other folds best. Null for
    a run of one fold."""
    counts = materialize(scored.groupBy(*RUN_FOLD, "score").agg(F.count("*").alias("n"), F.sum("label").alias("positives")), "score_counts")
    folds = counts.select("run_id", F.col("fold").alias("held")).distinct()
    # All folds of a score, then once for each fold less what that fold has.
    whole = counts.groupBy("run_id", "score").agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    own = counts.select("run_id", "score", F.col("fold").alias("held"), F.col("n").alias("own_n"), F.col("positives").alias("own"))
    others = (
        whole.join(folds, "run_id").join(own, ["run_id", "score", "held"], "left")
        .select("run_id", F.col("held").alias("fold"), "score", (F.col("n") - F.coalesce("own_n", F.lit(0))).alias("n"), (F.col("positives") - F.coalesce("own", F.lit(0))).alias("positives"))
        .filter("n > 0")
    )
    blocks = materialize(isotonic_blocks(others, RUN_FOLD), "isotonic_blocks")
    values = isotonic_values(counts.select(*RUN_FOLD, "score"), blocks, RUN_FOLD)
    return scored.join(values, [*RUN_FOLD, "score"], "left").select(*scored.columns, "calibrated")
