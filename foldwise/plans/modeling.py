"""Modelling jobs of the tip study: category index, encoded features, forest fits,
cross-validation (resumable), importances and the learning curve.

All of them start from the folded supervised table (stratified folds, k = 5, seed 42)."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import crossval as cv
from foldwise.operators import modeling as mo
from foldwise.operators.sampling import bernoulli_sample
from foldwise.plans import trips
from foldwise.storage import materialize, publish
from foldwise.session import new_output_dir

log = logging.getLogger("foldwise")

SPEC = mo.ForestSpec()
HELD_OUT = 0
LEARNING_FRACTIONS = [0.2, 0.4, 0.6, 0.8, 1.0]


def encoded_input(spark: SparkSession, data_dir: str, spec: mo.Spec = SPEC) -> DataFrame:
    """Folded rows whose numeric features are all present, with what the model reads, from a table
    written once: every fold's fit and scoring reads it."""
    return encoded_and_given(spark, data_dir, spec)[0]


def encoded_and_given(spark: SparkSession, data_dir: str, spec: mo.Spec = SPEC) -> tuple[DataFrame, dict[int, int]]:
    """``encoded_input``, and how many rows of each fold there were before incomplete ones were left
    out."""
    folded = trips.folded_layer(spark, data_dir, written=False)
    written = materialize(folded.select("trip_id", "fold", spec.label, *spec.numeric, *spec.categorical))
    return mo.complete_rows(written, spec.numeric), {r["fold"]: r["count"] for r in written.groupBy("fold").count().collect()}


def index_zone_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of origin zone and day type over the training folds (fold != 0)."""
    folded = trips.folded_layer(spark, data_dir)
    return mo.category_index(folded.filter(F.col("fold") != HELD_OUT), mo.TRIP_CATEGORICAL_FEATURES)


def encode_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows: ten numeric features as doubles and one-hot origin zone and day
    type, one slot per value seen in the training folds; rows missing a number are dropped."""
    mo.check_no_leak(mo.TRIP_NUMERIC_FEATURES + mo.TRIP_CATEGORICAL_FEATURES)
    folded = trips.folded_layer(spark, data_dir)
    index = mo.category_index(folded.filter(F.col("fold") != HELD_OUT), mo.TRIP_CATEGORICAL_FEATURES)
    rows = mo.complete_rows(folded, mo.TRIP_NUMERIC_FEATURES).select(
        "trip_id", "fold", "label", *mo.TRIP_NUMERIC_FEATURES, *mo.TRIP_CATEGORICAL_FEATURES
    )
    return mo.one_hot_columns(rows, index, mo.TRIP_CATEGORICAL_FEATURES)


def fit_tip_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on folds 1..4 and score every encoded row of fold 0."""
    encoded = encoded_input(spark, data_dir)
    model = mo.fit_classifier(encoded.filter(F.col("fold") != HELD_OUT), SPEC)
    return mo.score_rows(model, encoded.filter(F.col("fold") == HELD_OUT), SPEC)


def cross_validate_forest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validation of the forest. Writes predictions, importances and the
    fold metrics under ``output_dir`` (a new folder by default) and returns the metrics."""
    out = output_dir or new_output_dir(spark, "cross_validation")
    encoded, given = encoded_and_given(spark, data_dir)
    return cv.cross_validate(spark, encoded, out, k=trips.FOLDS, spec=SPEC, given=given)


def resume_cross_validation(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Finish an interrupted cross-validation in ``output_dir``: complete folds are kept,
    the others (partial attempts included) are fitted again."""
    done = cv.completed_folds(spark, output_dir)
    log.info("folds already complete: %s", sorted(done))
    encoded, given = encoded_and_given(spark, data_dir)
    return cv.cross_validate(spark, encoded, output_dir, k=trips.FOLDS, spec=SPEC, given=given)


def forest_importances(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Impurity importances of each fold's forest from a cross-validation, by slot name."""
    out = output_dir or new_output_dir(spark, "cross_validation")
    cv.cross_validate(spark, encoded_input(spark, data_dir), out, k=trips.FOLDS, spec=SPEC)
    return cv.read_committed(spark, out, "importances").select("fold", "feature", "importance")


def learning_curve(spark: SparkSession, data_dir: str, fractions: list[float] = LEARNING_FRACTIONS, seed: int = 42) -> DataFrame:
    """Refit on Bernoulli subsamples of the training folds; train AUC and fold-0 AUC per size."""
    return learning_curve_from(encoded_input(spark, data_dir), fractions, seed)


def learning_curve_from(
    encoded: DataFrame,
    fractions: list[float] = LEARNING_FRACTIONS,
    seed: int = 42,
    parallelism: int = 5,
    spec: mo.ForestSpec = SPEC,
) -> DataFrame:
    """Learning curve over a materialized encoded table carrying ``fold``: one independent fit
    per fraction, up to ``parallelism`` of them at once."""
    spark = encoded.sparkSession
    train = encoded.filter(F.col("fold") != HELD_OUT)
    test = encoded.filter(F.col("fold") == HELD_OUT)

    def point(fraction: float) -> tuple:
        drawn = materialize(bernoulli_sample(train, fraction, seed, ["trip_id"]), "learning_sample")
        model = mo.fit_classifier(drawn, spec)
        return (
            float(fraction), int(drawn.count()),
            cv.auc_of(mo.score_rows(model, drawn, spec)), cv.auc_of(mo.score_rows(model, test, spec)),
        )

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(fractions)))) as pool:
        rows = list(pool.map(point, fractions))
    return spark.createDataFrame(rows, "fraction double, n_train bigint, auc_train double, auc_test double")


def usual_classifiers() -> dict[str, mo.Spec]:
    """A forest, boosted trees and logistic regression without regularisation."""
    return {
        "random_forest": SPEC,
        "gbt": mo.ClassifierSpec(GBTClassifier(maxIter=20, maxDepth=5, seed=42)),
        "logistic": mo.ClassifierSpec(LogisticRegression(regParam=0.0)),
    }


def compare_classifiers(
    spark: SparkSession, data_dir: str, classifiers: dict[str, mo.Spec] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate several kinds of classifier on the same folds; one row per kind and fold."""
    encoded, given = encoded_and_given(spark, data_dir)
    return compare_on_folds(encoded, classifiers or usual_classifiers(), output_dir or new_output_dir(spark, "classifiers"), given)


def compare_on_folds(encoded: DataFrame, classifiers: dict[str, mo.Spec], output_dir: str, given: dict[int, int] | None = None) -> DataFrame:
    """Cross-validation of each classifier over a written table with ``fold``. Each kind's results are
    written under ``output_dir`` in a folder of its name."""
    spark = encoded.sparkSession
    tables = []
    for kind, spec in classifiers.items():
        log.info("cross-validating %s", kind)
        metrics = cv.cross_validate(spark, encoded, f"{output_dir}/{kind}", k=trips.FOLDS, spec=spec, given=given)
        tables.append(metrics.select(F.lit(kind).alias("model_kind"), "*"))
    return reduce(DataFrame.unionByName, tables)


def score_population(spark: SparkSession, data_dir: str, spec: mo.Spec = SPEC) -> DataFrame:
    """Fit the forest on the stratified sample and score every clean card trip with it.

    The scored trips are written; the log has the AUC-ROC over those outside the sample."""
    sample = trips.supervised_layer(spark, data_dir)
    model = mo.fit_classifier(sample, spec)
    population = trips.supervised_from_sample(trips.clean_trips(spark, data_dir))
    scored = publish(mo.score_rows(model, population, spec, keep=["stratum"]), "scored_population")
    unseen = scored.join(sample.select("trip_id").distinct(), "trip_id", "left_anti")
    log.info("AUC-ROC over the trips outside the sample: %s", cv.auc_of(unseen))
    return scored


def tune_forest(spark: SparkSession, data_dir: str, depths: list[int] | None = None, output_dir: str | None = None) -> DataFrame:
    """Choose the forest's depth by cross-validation, then test the choice once on the fold kept out."""
    return tune_depth(encoded_input(spark, data_dir), depths or [4, 8, 12], output_dir or new_output_dir(spark, "tuning"))


def tune_depth(encoded: DataFrame, depths: list[int], output_dir: str, spec: mo.ForestSpec = SPEC) -> DataFrame:
    """Cross-validate each depth on all folds but ``HELD_OUT``; fit the one of highest mean AUC-PR (the
    smallest of equals) on them together and test it on ``HELD_OUT``. One row per depth."""
    spark = encoded.sparkSession
    rest = encoded.filter(F.col("fold") != HELD_OUT)
    inner = [f for f in range(trips.FOLDS) if f != HELD_OUT]
    tables = [
        cv.cross_validate(spark, rest, f"{output_dir}/max_depth={d}", spec=replace(spec, max_depth=d), folds=inner).withColumn("max_depth", F.lit(d))
        for d in depths
    ]
    areas = ("auc_pr", "auc_roc")
    means = reduce(DataFrame.unionByName, tables).groupBy("max_depth").agg(
        *(f(a).alias(f"{name}_{a}") for a in areas for name, f in (("mean", F.avg), ("std", F.stddev_samp)))
    )
    results = [r.asDict() for r in means.collect()]
    # Means are rounded, since the order of a sum must not decide between equals.
    best = max(results, key=lambda r: (round(r["mean_auc_pr"] or 0.0, 12), -r["max_depth"]))["max_depth"]
    chosen = replace(spec, max_depth=best)
    model = mo.fit_classifier(rest, chosen)
    test_roc, test_pr = cv.areas(mo.score_rows(model, encoded.filter(F.col("fold") == HELD_OUT), chosen))
    rows = [
        (r["max_depth"], *(r[c] for c in means.columns[1:]), r["max_depth"] == best, *((test_pr, test_roc) if r["max_depth"] == best else (None, None)))
        for r in results
    ]
    columns = ", ".join(f"{c} double" for c in means.columns[1:])
    return spark.createDataFrame(rows, f"max_depth int, {columns}, chosen boolean, test_auc_pr double, test_auc_roc double")


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on all earlier months and test it on the next, month by month."""
    supervised = trips.supervised_layer(spark, data_dir)
    return backtest(materialize(mo.complete_rows(supervised, SPEC.numeric).select("trip_id", SPEC.label, *SPEC.numeric, *SPEC.categorical)))


def backtest(rows: DataFrame, spec: mo.Spec = SPEC, period: str = "pickup_month", parallelism: int = 5) -> DataFrame:
    """One fit for each value of ``period`` but the first, on the rows of all earlier ones.

    ``rows`` should be written and complete. Both areas are null if the earlier rows have one label only."""
    spark = rows.sparkSession
    sizes = [
        (int(r[period]), r["n"], r["positives"])
        for r in rows.groupBy(period).agg(F.count("*").alias("n"), F.count_if(F.col(spec.label) == 1).alias("positives")).orderBy(period).collect()
    ]

    def tested(k: int) -> tuple:
        now, n_test, positives = sizes[k]
        n_train, known = (sum(s[i] for s in sizes[:k]) for i in (1, 2))
        both = (None, None)
        if 0 < known < n_train:
            model = mo.fit_classifier(rows.filter(F.col(period) < now), spec)
            both = cv.areas(mo.score_rows(model, rows.filter(F.col(period) == now), spec))
        return now, n_train, n_test, positives / n_test, *both

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(tested, range(1, len(sizes))))
    return spark.createDataFrame(found, f"{period} int, n_train bigint, n_test bigint, prevalence double, auc_roc double, auc_pr double")
