"""Variability of logged fold metrics: long and wide forms, t-interval summaries, box-plot
numbers, gaps, best folds, leaderboards and feature-importance stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.expressions import ratio_or_null, t_critical_975
from foldwise.operators.quantiles import exact_quantiles, log_band
from foldwise.operators.ranking import two_pass_rank, unit_interval_bucket
from foldwise.operators.tables import attach
from foldwise.storage import materialize


def to_long(df: DataFrame, ids: list[str], metrics: list[str], name: str = "metric", value: str = "value") -> DataFrame:
    """One row per id and metric, nulls kept."""
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(ids, metrics, name, value)


def to_wide(long: DataFrame, index: list[str], key: str, value: str, keys: list, prefix: str = "") -> DataFrame:
    """Pivot ``key`` into one column per given key value (no extra job to find the values)."""
    wide = long.groupBy(*index).pivot(key, keys).agg(F.max(value))
    return wide.select(*index, *[F.col(str(k)).alias(f"{prefix}{k}") for k in keys])


def metric_summary(long: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """n, mean, sample std, min, max, CV% and the 95% t-interval over non-null values.

    std and the interval are null for one value; CV% is null when the mean is 0.
    """
    v = F.col(value)
    agg = long.filter(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    std = F.when(F.col("n") >= 2, F.col("std"))
    half = t_critical_975(F.col("n") - 1) * std / F.sqrt(F.col("n").cast("double"))
    return agg.select(
        *by, "n", "mean", std.alias("std"), "min", "max",
        (100.0 * ratio_or_null(std, F.col("mean"))).alias("cv_pct"),
        (F.col("mean") - half).alias("ci_low"),
        (F.col("mean") + half).alias("ci_high"),
    )


def box_summary(long: DataFrame, by: list[str], value: str = "value", whisker: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within
    ``whisker`` x IQR of the quartiles, and the count of values beyond them.

    Everything is computed from distinct values with counts (written once), so the input is
    scanned a single time."""
    counts = materialize(
        long.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__c")),
        "value_counts",
    )
    q = exact_quantiles(counts, by, "__v", [0.25, 0.5, 0.75], weight="__c")
    quart = q.groupBy(*by).pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value")).select(
        *by, F.col("`0.25`").alias("q1"), F.col("`0.5`").alias("median"), F.col("`0.75`").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = attach(counts, quart, by, ["q1", "median", "q3"]).withColumn("__lo", F.col("q1") - whisker * iqr).withColumn(
        "__hi", F.col("q3") + whisker * iqr
    )
    v, c = F.col("__v"), F.col("__c")
    return fenced.groupBy(*by).agg(
        F.sum(c).cast("long").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("__lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("__lo")) | (v > F.col("__hi")), c).otherwise(0)).cast("long").alias("n_outliers"),
    )


def overfit_gap(metrics: DataFrame, by: list[str] = ["run_id"], fold: str = "fold") -> DataFrame:
    """Signed train-minus-test AUC per fold and its mean over the group's folds."""
    gap = F.col("auc_roc_train") - F.col("auc_roc")
    return metrics.select(*by, fold, "auc_roc", "auc_roc_train", gap.alias("gap")).withColumn(
        "mean_gap", F.avg("gap").over(Window.partitionBy(*by))
    )


def best_fold(metrics: DataFrame, by: list[str] = ["run_id"], fold: str = "fold") -> DataFrame:
    """The fold maximising AUC-PR - |train AUC - test AUC|; the lowest fold wins a tie."""
    ok = metrics.filter(F.col("auc_pr").isNotNull() & F.col("auc_roc").isNotNull() & F.col("auc_roc_train").isNotNull())
    gap = F.col("auc_roc_train") - F.col("auc_roc")
    scored = ok.select(*by, fold, "auc_pr", "auc_roc", gap.alias("gap"), (F.col("auc_pr") - F.abs(gap)).alias("criterion"))
    best = F.max(F.struct(F.col("criterion"), (-F.col(fold)).alias("__nf"), "auc_pr", "auc_roc", "gap"))
    return scored.groupBy(*by).agg(best.alias("__b")).select(
        *by, (-F.col("__b.__nf")).cast("int").alias(fold), "__b.auc_pr", "__b.auc_roc", "__b.gap", "__b.criterion"
    )


def rank_desc_unit(df: DataFrame, value: str, tiebreak: str, rank_col: str = "rank") -> DataFrame:
    """Global rank by ``value`` (in [0, 1]) descending, then ``tiebreak`` ascending, without a
    single-task window: the two-pass rank split into value bands."""
    return two_pass_rank(
        df, [], [F.col(value).desc(), F.col(tiebreak).asc()], unit_interval_bucket(value, 1024), rank_col, bucket_descending=True
    )


def run_leaderboard(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs ranked by mean AUC-PR (ties by run id), with settings, mean AUC-ROC and gap."""
    per_run = metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("auc_pr").alias("mean_auc_pr"),
        F.avg("auc_roc").alias("mean_auc_roc"),
        F.avg(F.col("auc_roc_train") - F.col("auc_roc")).alias("mean_gap"),
    ).filter(F.col("mean_auc_pr").isNotNull())
    ranked = rank_desc_unit(materialize(per_run, "run_means"), "mean_auc_pr", "run_id")
    settings = runs.select("run_id", "model_kind", "num_trees", "max_depth", "k_folds")
    return ranked.join(settings, on="run_id", how="left").select(
        "run_id", "rank", "model_kind", "num_trees", "max_depth", "k_folds", "n_folds", "mean_auc_pr", "mean_auc_roc", "mean_gap"
    )


def most_stable_runs(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs with at least two folds ranked by CV% of AUC-PR ascending, then higher mean, then
    run id."""
    ok = materialize(summary.filter((F.col("n") >= 2) & F.col("cv_pct").isNotNull()), "run_spread")
    ranked = two_pass_rank(
        ok, [], [F.col("cv_pct").asc(), F.col("mean").desc(), F.col("run_id").asc()], log_band("cv_pct", 16), "rank"
    )
    settings = runs.select("run_id", "model_kind", "num_trees", "max_depth")
    return ranked.join(settings, on="run_id", how="left").select(
        "run_id", "rank", "model_kind", "num_trees", "max_depth", "n", "mean", "cv_pct"
    )


def fold_time_summary(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Total, mean and slowest fold time per run, with its settings; failed folds count."""
    per_run = metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_folds"), F.sum("seconds").alias("total_seconds"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"),
    )
    return per_run.join(runs.select("run_id", "model_kind", "num_trees"), on="run_id", how="left").select(
        "run_id", "model_kind", "num_trees", "n_folds", "total_seconds", "mean_seconds", "max_seconds"
    )


def importance_stability(imp: DataFrame, by: list[str] = ["run_id"]) -> DataFrame:
    """Folds naming each feature, its mean importance and sample std (null for one fold)."""
    return imp.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("importance").alias("mean_importance"),
        F.stddev_samp("importance").alias("std_importance"),
    )


def top_features(stability: DataFrame, k: int = 12, by: list[str] = ["run_id"]) -> DataFrame:
    """The k features of highest mean importance per group (ties by name, byte order).
    Each window partition holds one run's features, a set bounded by the feature vector."""
    w = Window.partitionBy(*by).orderBy(F.col("mean_importance").desc(), F.col("feature").asc())
    return stability.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        *by, "rank", "feature", "mean_importance", "std_importance"
    )


def importance_by_kind(imp: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean and spread of each feature's importance over all runs and folds of a model kind."""
    joined = imp.join(runs.select("run_id", "model_kind"), on="run_id", how="inner")
    return joined.groupBy("model_kind", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("run_id").alias("runs"),
        F.avg("importance").alias("mean_importance"), F.stddev_samp("importance").alias("std_importance"),
    )


def compare_to_baseline(fold_metrics_long: DataFrame, baseline: DataFrame, by: list[str] = ["run_id"]) -> DataFrame:
    """Mean, sample std and CV% of each metric over folds, and the gain over the majority
    baseline for AUC-ROC, AUC-PR and accuracy (null for the other metrics)."""
    v = F.col("value")
    agg = fold_metrics_long.groupBy(*by, "metric").agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))
    base = baseline.select(*by, "auc_roc", "auc_pr", "accuracy")
    ref = F.when(F.col("metric") == "auc_roc", F.col("auc_roc")).when(F.col("metric") == "auc_pr", F.col("auc_pr")).when(
        F.col("metric") == "accuracy", F.col("accuracy")
    )
    return attach(agg, base, by, ["auc_roc", "auc_pr", "accuracy"], how="left").select(
        *by, "metric", "mean", "std", (100.0 * ratio_or_null(F.col("std"), F.col("mean"))).alias("cv_pct"),
        (F.col("mean") - ref).alias("gain"),
    )
