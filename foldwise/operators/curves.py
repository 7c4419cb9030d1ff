"""Score-ranking diagnostics: cumulative counts, ROC and PR curves, exact areas, the mean ROC
band, calibration, cumulative gain and kernel densities.

All curves start from one row per group and *distinct* score with its positive and negative
counts (``score_counts``), so tied scores form one point and the work shrinks to the number
of distinct scores before anything is ordered. Running counts by descending score come from
the two-pass running sum, banded on the score, so no task holds a whole group.

For a distinct score s with running counts cum_tp(s), cum_fp(s) (rows scoring >= s), the
curve point just before it is (cum_tp - n_pos, cum_fp - n_neg): every segment of every curve
is known from one row, with no lag over an ordered window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import ratio_or_null, ratio_or_zero
from foldwise.operators.ranking import running_totals, unit_interval_bucket
from foldwise.operators.quantiles import exact_quantiles
from foldwise.operators.tables import attach
from foldwise.storage import materialize

SCORE_BANDS = 1024


def score_counts(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., score, n_pos, n_neg): rows at exactly each distinct non-null score."""
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("score"))
        .agg(F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) != 1).alias("n_neg"))
    )


def cumulative_counts(counts: DataFrame, by: list[str], bands: int = SCORE_BANDS) -> DataFrame:
    """Add cum_tp and cum_fp: positives and negatives scoring at or above each score."""
    return running_totals(
        counts, by, "score", {"cum_tp": "n_pos", "cum_fp": "n_neg"},
        bucket=unit_interval_bucket("score", bands), descending=True,
    )


def curve_points(
    scored: DataFrame, by: list[str], label: str = "label", score: str = "score", write_counts: bool = True
) -> DataFrame:
    """Cumulative counts with the group's class totals P and N on every row.

    The per-score counts are written once: the running sums and the class totals both read
    them, so the scored table is scanned (and de-duplicated) a single time. A caller whose
    input is already cached may skip the write (``write_counts=False``)."""
    counts = score_counts(scored, by, label, score)
    return points_of_counts(materialize(counts, "score_counts") if write_counts else counts, by)


def points_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``curve_points`` from counts per distinct score that are there already (by..., score, n_pos, n_neg)."""
    totals = counts.groupBy(*by).agg(F.sum("n_pos").alias("P"), F.sum("n_neg").alias("N"))
    return attach(cumulative_counts(counts, by), totals, by, ["P", "N"])


def roc_curve(points: DataFrame, by: list[str]) -> DataFrame:
    """(by..., threshold, fpr, tpr): the origin (threshold null) and one point per distinct
    score. Class totals are floored at 1."""
    pts = points.select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("cum_fp") / F.greatest(F.col("N"), F.lit(1))).alias("fpr"),
        (F.col("cum_tp") / F.greatest(F.col("P"), F.lit(1))).alias("tpr"),
    )
    origin = points.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(pts)


def pr_curve(points: DataFrame, by: list[str]) -> DataFrame:
    """(by..., threshold, recall, precision): one point per distinct score, no origin."""
    return points.select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("cum_tp") / F.greatest(F.col("P"), F.lit(1))).alias("recall"),
        (F.col("cum_tp") / F.greatest(F.col("cum_tp") + F.col("cum_fp"), F.lit(1))).alias("precision"),
    )


def auc_roc(points: DataFrame, by: list[str]) -> DataFrame:
    """(by..., n_pos, n_neg, auc_roc): the probability that a positive outscores a negative,
    ties counting one half (the trapezoid area of the ROC curve). Null without both classes."""
    below = F.col("N") - F.col("cum_fp")
    wins = F.col("n_pos").cast("double") * (below.cast("double") + 0.5 * F.col("n_neg").cast("double"))
    agg = points.groupBy(*by).agg(
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"), F.sum(wins).alias("__wins")
    )
    return agg.select(
        *by,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        ratio_or_null(F.col("__wins"), F.col("n_pos").cast("double") * F.col("n_neg").cast("double")).alias("auc_roc"),
    )


def _precision_before() -> Column:
    """Precision of the curve point just above a score (its own precision at the top)."""
    tp_prev = F.col("cum_tp") - F.col("n_pos")
    fp_prev = F.col("cum_fp") - F.col("n_neg")
    own = ratio_or_zero(F.col("cum_tp"), F.col("cum_tp") + F.col("cum_fp"))
    return F.when(tp_prev + fp_prev > 0, tp_prev / (tp_prev + fp_prev)).otherwise(own)


def auc_pr(points: DataFrame, by: list[str]) -> DataFrame:
    """(by..., auc_pr): trapezoid area under precision over recall, starting at recall 0 with
    the first point's precision. Null without positives."""
    own = ratio_or_zero(F.col("cum_tp"), F.col("cum_tp") + F.col("cum_fp"))
    area = F.col("n_pos").cast("double") * (own + _precision_before()) / 2.0
    agg = points.groupBy(*by).agg(F.first("P").alias("__P"), F.sum(area).alias("__a"))
    return agg.select(*by, ratio_or_null(F.col("__a"), F.col("__P")).alias("auc_pr"))


def average_precision(points: DataFrame, by: list[str]) -> DataFrame:
    """(by..., average_precision): sum over points of (recall step) x precision, the first
    step from recall 0 included."""
    own = F.col("cum_tp") / F.greatest(F.col("cum_tp") + F.col("cum_fp"), F.lit(1))
    agg = points.groupBy(*by).agg(F.first("P").alias("__P"), F.sum(F.col("n_pos") * own).alias("__a"))
    return agg.select(*by, (F.col("__a") / F.greatest(F.col("__P"), F.lit(1))).alias("average_precision"))


def binned_auc_roc(points: DataFrame, by: list[str], max_bins: int = 1000) -> DataFrame:
    """AUC-ROC from a curve of at most ``max_bins`` points: with D distinct scores, runs of
    ceil(D / max_bins) of them (best first) merge into one point. Up to ``max_bins`` distinct
    scores each is a point and the area is exact. Groups need both classes."""
    ranked = running_totals(
        points.withColumn("__one", F.lit(1)), by, "score", {"__rank": "__one"},
        bucket=unit_interval_bucket("score", SCORE_BANDS), descending=True,
    )
    distinct = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("__D"))
    grouping = F.ceil(F.col("__D") / max_bins)
    chunked = attach(ranked, distinct, by, ["__D"]).withColumn("__chunk", F.ceil(F.col("__rank") / grouping))
    chunks = chunked.groupBy(*by, "__chunk").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"),
        F.max("cum_tp").alias("cum_tp"), F.max("cum_fp").alias("cum_fp"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    tpr = F.col("cum_tp") / F.col("P")
    fpr = F.col("cum_fp") / F.col("N")
    tpr_prev = (F.col("cum_tp") - F.col("n_pos")) / F.col("P")
    fpr_prev = (F.col("cum_fp") - F.col("n_neg")) / F.col("N")
    both = (F.col("P") > 0) & (F.col("N") > 0)
    trap = F.when(both, (fpr - fpr_prev) * (tpr + tpr_prev) / 2.0)
    return chunks.groupBy(*by).agg(F.sum(trap).alias("auc_roc"), F.first("P").alias("__P"), F.first("N").alias("__N")).filter(
        (F.col("__P") > 0) & (F.col("__N") > 0)
    ).select(*by, "auc_roc")


def roc_on_grid(points: DataFrame, by: list[str], n_points: int = 200) -> DataFrame:
    """TPR of each group's ROC curve on the grid x_j = j / (n_points - 1), by linear
    interpolation between consecutive points in FPR order. Where several points share an
    FPR the highest TPR holds at that FPR; TPR(0) is 0 and TPR(1) is 1. Groups need both
    classes.

    Each sloped segment, known from one row, emits the grid points it covers (a range join
    written as an explode of integer candidates), so the work is linear in points + grid.
    """
    last = n_points - 1
    both = points.filter((F.col("P") > 0) & (F.col("N") > 0))
    seg = both.filter(F.col("n_neg") > 0).select(
        *by,
        ((F.col("cum_fp") - F.col("n_neg")) / F.col("N")).alias("__x0"),
        ((F.col("cum_tp") - F.col("n_pos")) / F.col("P")).alias("__y0"),
        (F.col("cum_fp") / F.col("N")).alias("__x1"),
        (F.col("cum_tp") / F.col("P")).alias("__y1"),
    )
    lo = F.greatest(F.floor(F.col("__x0") * last) - 1, F.lit(0)).cast("int")
    hi = F.least(F.ceil(F.col("__x1") * last) + 1, F.lit(last)).cast("int")
    cand = seg.select("*", F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("j"))
    x = F.col("j") / float(last)
    inside = cand.filter((x >= F.col("__x0")) & (x < F.col("__x1")))
    interp = inside.select(
        *by, "j",
        (F.col("__y0") + (x - F.col("__x0")) * (F.col("__y1") - F.col("__y0")) / (F.col("__x1") - F.col("__x0"))).alias("tpr"),
    )
    ends = both.select(*by).distinct().select(
        *by, F.explode(F.array(F.struct(F.lit(0).alias("j"), F.lit(0.0).alias("tpr")), F.struct(F.lit(last).alias("j"), F.lit(1.0).alias("tpr")))).alias("__e")
    ).select(*by, "__e.j", "__e.tpr")
    return interp.filter((F.col("j") > 0) & (F.col("j") < last)).unionByName(ends)


def mean_roc_band(points: DataFrame, by: list[str], fold: str = "fold", n_points: int = 200) -> DataFrame:
    """Mean ROC over the folds of each group on an even FPR grid, with the population standard
    deviation, the band mean +- std clipped to [0, 1], and the mean and population std of the
    folds' AUC."""
    keys = by + [fold]
    grid = roc_on_grid(points, keys, n_points)
    band = grid.groupBy(*by, "j").agg(F.avg("tpr").alias("mean_tpr"), F.stddev_pop("tpr").alias("std_tpr"))
    aucs = auc_roc(points, keys).filter(F.col("auc_roc").isNotNull()).groupBy(*by).agg(
        F.avg("auc_roc").alias("mean_auc"), F.stddev_pop("auc_roc").alias("std_auc")
    )
    return attach(band, aucs, by, ["mean_auc", "std_auc"]).select(
        *by, "j", (F.col("j") / float(n_points - 1)).alias("fpr"), "mean_tpr", "std_tpr",
        F.greatest(F.col("mean_tpr") - F.col("std_tpr"), F.lit(0.0)).alias("lower"),
        F.least(F.col("mean_tpr") + F.col("std_tpr"), F.lit(1.0)).alias("upper"),
        "mean_auc", "std_auc",
    )


def calibration_curve(scored: DataFrame, by: list[str], bins: int = 10) -> DataFrame:
    """Equal-frequency reliability table: bin edges are the exact score quantiles at i / bins;
    a score's bin is the number of inner edges at or below it, so a score on an edge goes up.
    One row per non-empty bin: n, mean score and positive rate."""
    counts = materialize(score_counts(scored, by), "score_counts")
    inner = [i / bins for i in range(1, bins)]
    weighted = counts.select(*by, "score", (F.col("n_pos") + F.col("n_neg")).alias("__w"))
    edges = exact_quantiles(weighted, by, "score", inner, weight="__w").groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("q", "value"))).alias("__e")
    )
    binned = attach(counts, edges, by, ["__e"]).withColumn(
        "bin", F.size(F.filter("__e", lambda e: e["value"] <= F.col("score"))).cast("int")
    )
    n = F.col("n_pos") + F.col("n_neg")
    return binned.groupBy(*by, "bin").agg(
        F.sum(n).alias("n"), F.sum(F.col("score") * n).alias("__s"), F.sum("n_pos").alias("__p")
    ).select(*by, "bin", "n", (F.col("__s") / F.col("n")).alias("mean_score"), (F.col("__p") / F.col("n")).alias("positive_rate"))


def gain_curve(points: DataFrame, by: list[str]) -> DataFrame:
    """Share of positives captured against share of rows taken, best scores first."""
    return points.select(
        *by,
        F.col("score").alias("threshold"),
        ((F.col("cum_tp") + F.col("cum_fp")) / (F.col("P") + F.col("N"))).alias("share_rows"),
        (F.col("cum_tp") / F.greatest(F.col("P"), F.lit(1))).alias("share_positives"),
    )


def kernel_density(
    values: DataFrame,
    by: list[str],
    value: str,
    n_points: int = 200,
    cut: float = 3.0,
    weight: str | None = None,
) -> DataFrame:
    """Gaussian kernel density per group on ``n_points`` even grid points from
    min - cut x h to max + cut x h, with Scott's bandwidth h = std x n^(-1/5) (sample std).
    Groups with fewer than two values or no spread give no rows.

    Values are first reduced to distinct values with counts (written once), then each
    distinct value adds its kernel to the grid points: work is distinct values x grid
    points, never rows x grid. The spread is the exact two-step sample variance over the
    distinct values.
    """
    w = F.col(weight) if weight else F.lit(1)
    distinct = materialize(
        values.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("__v")).agg(F.sum(w).cast("long").alias("__c")),
        "value_counts",
    )
    first = distinct.groupBy(*by).agg(
        F.sum("__c").alias("__n"), (F.sum(F.col("__c") * F.col("__v")) / F.sum("__c")).alias("__mean"),
        F.min("__v").alias("__lo"), F.max("__v").alias("__hi"),
    )
    spread = attach(distinct, first, by, ["__mean"]).groupBy(*by).agg(
        F.sum(F.col("__c") * F.pow(F.col("__v") - F.col("__mean"), 2)).alias("__ss")
    )
    stats = attach(first, spread, by, ["__ss"]).withColumn(
        "__sd", F.when(F.col("__n") >= 2, F.sqrt(F.col("__ss") / (F.col("__n") - 1)))
    ).filter((F.col("__n") >= 2) & (F.col("__sd") > 0))
    h = F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2)
    stats = stats.withColumn("__h", h).withColumn("__start", F.col("__lo") - cut * F.col("__h")).withColumn(
        "__width", (F.col("__hi") + cut * F.col("__h")) - (F.col("__lo") - cut * F.col("__h"))
    )
    x = F.col("__start") + F.col("j") * F.col("__width") / float(n_points - 1)
    kern = F.col("__c") * F.exp(-F.pow(x - F.col("__v"), 2) / (2.0 * F.col("__h") * F.col("__h")))
    stat_cols = ["__n", "__h", "__start", "__width"]
    contrib = attach(distinct, stats, by, stat_cols).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("j")
    ).select(*by, "j", x.alias("x"), kern.alias("__k"), "__n", "__h")
    norm = F.col("__n") * F.col("__h") * math.sqrt(2.0 * math.pi)
    return contrib.groupBy(*by, "j").agg(F.first("x").alias("x"), F.sum("__k").alias("__k"), F.first(norm).alias("__z")).select(
        *by, F.col("j").cast("int").alias("j"), "x", (F.col("__k") / F.col("__z")).alias("density")
    )
