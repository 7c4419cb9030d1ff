"""Hard-prediction metrics of a binary classifier, grouped by any key (run, fold, ...).

Input is a scored table with a 0/1 ``label``, a class-1 ``score`` and a 0/1 ``prediction``.
Everything is one grouped aggregation with conditional counts; the formulas then run on the
small table of counts. Counts become doubles before they are multiplied, and a zero
denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.expressions import f1_score, matthews, ratio_or_zero
from foldwise.operators.prepare import decode_values
from foldwise.storage import materialize


def confusion_counts(scored: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn per group over rows with a prediction."""
    y, p = F.col(label), F.col(prediction)
    return (
        scored.filter(p.isNotNull())
        .groupBy(*by)
        .agg(
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y != 1) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p != 1)).alias("fn"),
            F.count_if((y != 1) & (p != 1)).alias("tn"),
        )
    )


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, specificity, F1, balanced accuracy and MCC."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (
        counts.withColumn("accuracy", ratio_or_zero(tp + tn, tp + fp + fn + tn))
        .withColumn("precision", ratio_or_zero(tp, tp + fp))
        .withColumn("recall", ratio_or_zero(tp, tp + fn))
        .withColumn("specificity", ratio_or_zero(tn, tn + fp))
        .withColumn("f1", f1_score("precision", "recall"))
        .withColumn("balanced_accuracy", (F.col("recall") + F.col("specificity")) / 2.0)
        .withColumn("mcc", matthews(tp, fp, fn, tn))
    )


def binary_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    return with_binary_metrics(confusion_counts(scored, by))


def confusion_matrix(scored: DataFrame, by: list[str]) -> DataFrame:
    """Four rows per group, (actual, predicted, n, share_of_actual); empty cells stay."""
    counts = confusion_counts(scored, by)
    cells = counts.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n"), (F.col("tn") + F.col("fp")).alias("__a")),
                F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n"), (F.col("tn") + F.col("fp")).alias("__a")),
                F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n"), (F.col("tp") + F.col("fn")).alias("__a")),
                F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n"), (F.col("tp") + F.col("fn")).alias("__a")),
            )
        ).alias("__c"),
    )
    return cells.select(
        *by,
        F.col("__c.actual").alias("actual"),
        F.col("__c.predicted").alias("predicted"),
        F.col("__c.n").alias("n"),
        ratio_or_zero(F.col("__c.n"), F.col("__c.__a")).alias("share_of_actual"),
    )


CLASS_NAMES = {0: "low tip", 1: "high tip"}


def per_class_report(scored: DataFrame, by: list[str], class_names: dict[int, str] = CLASS_NAMES) -> DataFrame:
    """Precision, recall, F1 and support with each class in turn as the positive one."""
    counts = confusion_counts(scored, by)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    as_one = F.struct(
        F.lit(1).alias("class_label"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        (tp + fn).alias("support"),
    )
    as_zero = F.struct(
        F.lit(0).alias("class_label"),
        ratio_or_zero(tn, tn + fn).alias("precision"),
        ratio_or_zero(tn, tn + fp).alias("recall"),
        (tn + fp).alias("support"),
    )
    rows = counts.select(*by, F.explode(F.array(as_zero, as_one)).alias("__r")).select(*by, "__r.*")
    rows = decode_values(rows, "class_label", class_names, "class_name")
    return rows.select(
        *by, "class_label", "class_name", "precision", "recall",
        f1_score("precision", "recall").alias("f1"), "support",
    )


def sweep_thresholds(start: int = 2, stop: int = 38, denominator: int = 40) -> list[float]:
    """Thresholds i / denominator for i in start..stop (0.05 to 0.95 by 0.025 by default)."""
    return [i / denominator for i in range(start, stop + 1)]


def threshold_sweep(
    scored: DataFrame,
    by: list[str],
    start: int = 2,
    stop: int = 38,
    denominator: int = 40,
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """tp, fp, fn, tn, precision, recall, F1 and MCC at thresholds t = i / denominator for
    i in start..stop, predicting positive when score >= t.

    One scan and one shuffle: each row is assigned the highest threshold index its score reaches,
    rows are counted per index (a table of groups x thresholds, written once), and a running sum
    over the bounded threshold grid gives the counts at or above each threshold.
    """
    s = F.col(score)
    guess = F.floor(s * denominator).cast("long")
    reached = (
        F.when((guess + 1) / float(denominator) <= s, guess + 1)
        .when(guess / float(denominator) > s, guess - 1)
        .otherwise(guess)
    )
    idx = F.least(F.greatest(reached, F.lit(start - 1)), F.lit(stop)).cast("int")
    per_index = materialize(
        scored.filter(s.isNotNull()).groupBy(*by, idx.alias("__i")).agg(
            F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg")
        ),
        "threshold_counts",
    )
    totals = per_index.groupBy(*by).agg(F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"))
    grid = totals.select(*by, "__P", "__N", F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("__i"))
    # grid x per_index joins on the threshold index as well, so it is an equi-join even for a
    # whole-table group.
    above = Window.partitionBy(*by).orderBy(F.col("__i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        grid.join(per_index, on=by + ["__i"], how="left")
        .withColumn("tp", F.sum(F.coalesce(F.col("__pos"), F.lit(0))).over(above).cast("long"))
        .withColumn("fp", F.sum(F.coalesce(F.col("__neg"), F.lit(0))).over(above).cast("long"))
        .withColumn("fn", (F.col("__P") - F.col("tp")).cast("long"))
        .withColumn("tn", (F.col("__N") - F.col("fp")).cast("long"))
        .withColumn("threshold", F.col("__i") / float(denominator))
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return swept.select(
        *by, "threshold", "tp", "fp", "fn", "tn",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
    ).withColumn("f1", f1_score("precision", "recall")).withColumn("mcc", matthews("tp", "fp", "fn", "tn"))


def best_threshold(sweep: DataFrame, by: list[str], default: float = 0.5) -> DataFrame:
    """Lowest threshold reaching the highest F1, beside the F1 at the default threshold."""
    best = F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("__neg_t")))
    return sweep.groupBy(*by).agg(
        best.alias("__b"),
        F.max(F.when(F.abs(F.col("threshold") - default) < 1e-12, F.col("f1"))).alias("f1_at_half"),
    ).select(*by, (-F.col("__b.__neg_t")).alias("best_threshold"), F.col("__b.f1").alias("best_f1"), "f1_at_half")


def cost_threshold(scored: DataFrame, fn_costs: list[float]) -> DataFrame:
    """Threshold of least total cost per run, where a false positive costs 1 and a false negative each
    of ``fn_costs``; the lowest wins a tie.

    ``mean_cost`` is what a row costs when each fold is judged by the threshold that is best for the
    run's other folds (null for a run of one fold), ``mean_cost_at_half`` what it costs at 0.5.
    """
    sweep = materialize(threshold_sweep(scored, ["run_id", "fold"]).select("run_id", "fold", "threshold", "tp", "fp", "fn", "tn"), "fold_sweeps")
    every_fold = Window.partitionBy("run_id", "threshold")
    costs = (
        sweep.withColumn("all_fp", F.sum("fp").over(every_fold)).withColumn("all_fn", F.sum("fn").over(every_fold))
        .withColumn("folds", F.count("*").over(every_fold))
        .withColumn("fn_cost", F.explode(F.array(*map(F.lit, fn_costs))))
    )
    own = F.col("fp") + F.col("fn_cost") * F.col("fn")
    whole = F.col("all_fp") + F.col("fn_cost") * F.col("all_fn")
    others = F.col("all_fp") - F.col("fp") + F.col("fn_cost") * (F.col("all_fn") - F.col("fn"))
    by_fold = costs.groupBy("run_id", "fn_cost", "fold").agg(
        F.any_value(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        F.min(F.struct(whole.alias("cost"), "threshold")).alias("best"),
        F.min(F.struct(others.alias("cost"), "threshold", own.alias("own"))).alias("held_out"),
        F.max(F.when(F.col("threshold") == 0.5, own)).alias("at_half"),
        F.any_value("folds").alias("folds"),
    )
    n = F.sum("n")
    return by_fold.groupBy("run_id", "fn_cost").agg(
        n.alias("n"),
        F.min("best.threshold").alias("threshold"),
        F.when(F.any_value("folds") > 1, F.sum("held_out.own") / n).alias("mean_cost"),
        (F.sum("at_half") / n).alias("mean_cost_at_half"),
    )


def trivial_baseline(scored: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    """Majority-class reference: prevalence, its accuracy, AUC-ROC 0.5 and AUC-PR = prevalence."""
    prev = F.avg(F.col(label).cast("double"))
    return scored.groupBy(*by).agg(prev.alias("prevalence")).select(
        *by,
        "prevalence",
        F.greatest(F.col("prevalence"), 1.0 - F.col("prevalence")).alias("accuracy"),
        F.lit(0.5).alias("auc_roc"),
        F.col("prevalence").alias("auc_pr"),
    )
