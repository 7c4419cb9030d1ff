"""Model invariants: every held-out row is scored once, scores are probabilities, importances
sum to one, an unseen category is an all-zero block, and an interrupted cross-validation
resumes without repeating or keeping partial folds."""

import tempfile

import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import functions as F

from foldwise.operators import crossval as cv
from foldwise.operators import modeling as mo
from foldwise.plans import modeling, trips

SMALL = mo.ForestSpec(num_trees=5, max_depth=4)


@pytest.fixture(scope="module")
def encoded(spark, small_dir):
    return modeling.encoded_input(spark, small_dir, SMALL)


def test_scores_are_probabilities_and_rows_scored_once(encoded):
    model = mo.fit_classifier(encoded.filter(F.col("fold") != 0), SMALL)
    test = encoded.filter(F.col("fold") == 0)
    scored = mo.score_rows(model, test, SMALL)
    assert scored.count() == test.count()
    assert scored.select("trip_id").distinct().count() == test.select("trip_id").distinct().count()
    bad = scored.filter((F.col("score") < 0) | (F.col("score") > 1) | (F.col("prediction") != F.when(F.col("score") > 0.5, 1).otherwise(0)))
    assert bad.count() == 0
    imp = mo.feature_importances(model, SMALL)
    assert len(imp) == 15
    assert sum(v for _, v in imp) == pytest.approx(1.0)
    assert {n for n, _ in imp} >= {"trip_distance", "origin_zone_airport", "day_type_weekend"} or len({n for n, _ in imp}) == 15


def test_slots_are_named_in_each_models_own_order(encoded):
    for zones in (["airport"], ["manhattan"]):
        # The first zone comes three times, so the indexer puts it first.
        often = encoded.filter(F.col("origin_zone").isin(zones))
        train = encoded.union(often).union(often).union(often).union(often)
        counts = {c: {r[0]: r[1] for r in train.transform(lambda d: mo.complete_rows(d, SMALL.numeric)).groupBy(c).count().collect()} for c in SMALL.categorical}
        wanted = SMALL.numeric + [f"{c}_{v}" for c in SMALL.categorical for v in sorted(counts[c], key=lambda v, c=c: (-counts[c][v], v))]
        model = mo.fit_classifier(train, SMALL)
        assert mo.slot_names(model, SMALL) == wanted
        attributes = model.transform(mo.model_input(train, SMALL).limit(0)).schema["features"].metadata["ml_attr"]["attrs"]
        assert {a["idx"]: a["name"] for group in attributes.values() for a in group} == dict(enumerate(wanted))


def test_same_data_same_scores(encoded):
    train = encoded.filter(F.col("fold") != 0)
    test = encoded.filter(F.col("fold") == 0)
    a = {r.trip_id: r.score for r in mo.score_rows(mo.fit_classifier(train, SMALL), test, SMALL).collect()}
    b = {r.trip_id: r.score for r in mo.score_rows(mo.fit_classifier(train.repartition(3), SMALL), test, SMALL).collect()}
    assert a == b


def test_unseen_category_is_all_zero(spark):
    train = spark.createDataFrame([(1, 0, "airport"), (2, 1, "other"), (3, 1, "other")], "trip_id long, fold int, origin_zone string")
    index = mo.category_index(train, ["origin_zone"])
    assert {(r.value, r.idx) for r in index.collect()} == {("other", 0), ("airport", 1)}
    rows = spark.createDataFrame([(9, "manhattan")], "trip_id long, origin_zone string")
    enc = mo.one_hot_columns(rows, index, ["origin_zone"]).first()
    assert (enc.origin_zone_airport, enc.origin_zone_other) == (0.0, 0.0)


def test_leaky_feature_refused():
    with pytest.raises(ValueError):
        mo.classifier_pipeline(mo.ForestSpec(numeric=["trip_distance", "tip_amount"]))


def test_resume_finishes_only_missing_folds(spark, encoded):
    out = tempfile.mkdtemp(prefix="cv-resume-")
    cv.cross_validate(spark, encoded, out, k=5, spec=SMALL, folds=[0, 1])
    first = {r.fold: r.seconds for r in cv.read_committed(spark, out, "metrics").collect()}
    # A fold cut short after its predictions were written, before its metrics row.
    encoded.filter(F.col("fold") == 2).select("trip_id", F.col("label").cast("int").alias("label"), F.lit(0.5).alias("score"), F.lit(0).alias("prediction")).write.parquet(
        f"{out}/predictions/fold=2/attempt=a0-stopped"
    )
    metrics = cv.cross_validate(spark, encoded, out, k=5, spec=SMALL)
    rows = {r.fold: r for r in metrics.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert {f: rows[f].seconds for f in (0, 1)} == first
    preds = cv.read_committed(spark, out, "predictions")
    assert preds.count() == encoded.count()
    assert preds.filter(F.col("score") == 0.5).filter(F.col("fold") == 2).count() < encoded.filter(F.col("fold") == 2).count()
    sizes = {r.fold: r.n for r in encoded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(rows[f].n_test == sizes[f] and rows[f].n_train == encoded.count() - sizes[f] for f in rows)


def test_learning_curve_sizes(spark, encoded):
    curve = {r.fraction: r for r in modeling.learning_curve_from(encoded, [0.2, 1.0], spec=SMALL).collect()}
    n = encoded.filter(F.col("fold") != 0).count()
    assert curve[1.0].n_train == n
    assert abs(curve[0.2].n_train - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5
    assert all(0 <= r.auc_test <= 1 and 0 <= r.auc_train <= 1 for r in curve.values())


def test_encoded_rows_match_brute_force(spark, small_dir):
    enc = {r.trip_id: r for r in modeling.encode_trip_features(spark, small_dir).collect()}
    folded = trips.folded_layer(spark, small_dir).collect()
    train = [r for r in folded if r.fold != 0]
    seen = {c: sorted({getattr(r, c) for r in train}) for c in mo.TRIP_CATEGORICAL_FEATURES}
    complete = [r for r in folded if all(getattr(r, c) is not None and getattr(r, c) == getattr(r, c) for c in mo.TRIP_NUMERIC_FEATURES)]
    assert len(enc) == len({r.trip_id for r in complete})
    for r in complete[:200]:
        e = enc[r.trip_id]
        for c in mo.TRIP_CATEGORICAL_FEATURES:
            for v in seen[c]:
                assert getattr(e, f"{c}_{v}") == (1.0 if getattr(r, c) == v else 0.0)
        assert e.trip_distance == float(r.trip_distance) and e.pickup_hour == float(r.pickup_hour)


def test_classifiers_share_folds_and_rows(spark, encoded, tmp_path, caplog):
    kinds = {"forest": SMALL, "logistic": mo.ClassifierSpec(LogisticRegression(maxIter=5)), "gbt": mo.ClassifierSpec(GBTClassifier(maxIter=2, maxDepth=2, seed=1))}
    given = {f: 1000 + f for f in range(5)}
    with caplog.at_level("INFO", "foldwise"):
        rows = modeling.compare_on_folds(encoded, kinds, str(tmp_path), given).collect()
    sizes = {r["fold"]: r["count"] for r in encoded.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    assert {(r.model_kind, r.fold, r.n_train, r.n_test) for r in rows} == {(k, f, total - n, n) for k in kinds for f, n in sizes.items()}
    assert all(f"1003 rows given, {sizes[3]} rows scored" in caplog.text for _ in kinds)
    kept = cv.read_committed(spark, str(tmp_path / "logistic"), "predictions")
    assert kept.count() == total
    areas = {r.fold: r.auc_roc for r in rows if r.model_kind == "logistic"}
    assert cv.auc_of(kept.filter("fold = 2")) == pytest.approx(areas[2])


def test_depth_is_chosen_without_the_fold_kept_out(encoded, tmp_path):
    rows = modeling.tune_depth(encoded, [1, 3], str(tmp_path), SMALL).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 2 and len(chosen) == 1 and chosen[0].mean_auc_pr == max(r.mean_auc_pr for r in rows)
    assert [(r.test_auc_pr is None, r.test_auc_roc is None) for r in rows if not r.chosen] == [(True, True)]
    # Other labels in the fold kept out change its test alone.
    flipped = encoded.withColumn("label", F.when(F.col("fold") == 0, 1 - F.col("label")).otherwise(F.col("label")))
    (again,) = modeling.tune_depth(flipped, [chosen[0].max_depth], str(tmp_path / "flipped"), SMALL).collect()
    assert tuple(again)[:6] == pytest.approx(tuple(chosen[0])[:6])
    assert again.test_auc_roc == pytest.approx(1 - chosen[0].test_auc_roc)


def test_backtest_grows_month_by_month(encoded):
    rows = sorted(modeling.backtest(encoded.filter("pickup_month < 5"), SMALL).collect())
    assert [a.n_train + a.n_test for a in rows[:-1]] == [b.n_train for b in rows[1:]]
    assert rows[-1].n_train + rows[-1].n_test == encoded.filter("pickup_month < 5").count()
    one_label = modeling.backtest(encoded.filter("pickup_month < 3").withColumn("label", F.when(F.col("pickup_month") == 1, 1).otherwise(F.col("label"))), SMALL).collect()
    assert [(r.auc_roc, r.auc_pr) for r in one_label] == [(None, None)]


def test_population_is_scored_whole(spark, small_dir):
    scored = modeling.score_population(spark, small_dir, SMALL)
    wanted = mo.complete_rows(trips.supervised_from_sample(trips.clean_trips(spark, small_dir)), SMALL.numeric)
    columns = ["trip_id", "stratum", "label"]
    assert scored.columns == [*columns, "score", "prediction"]
    assert sorted(map(tuple, scored.select(columns).collect())) == sorted(map(tuple, wanted.select(columns).collect()))
    assert scored.groupBy("trip_id").agg(F.count_distinct("score").alias("n")).filter("n > 1").isEmpty()
    assert scored.filter("score < 0 or score > 1 or prediction <> int(score > 0.5)").isEmpty()
