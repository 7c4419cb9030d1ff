"""Hand-worked cases: eight predictions, summaries, sample sizes, quotas, draws and folds."""


import pytest
from pyspark.sql import functions as F

from foldwise.functions.expressions import matthews, t_critical_975
from foldwise.operators import classification as cl
from foldwise.operators import curves as cu
from foldwise.operators import folds as fo
from foldwise.operators import prepare as pr
from foldwise.operators import sampling as sa
from foldwise.operators import summaries as su

# Eight made-up predictions (label, score), worked by hand.
EIGHT = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def eight(spark):
    rows = [(7, 0, y, s, 1 if s > 0.5 else 0) for y, s in EIGHT]
    return spark.createDataFrame(rows, "run_id long, fold int, label int, score double, prediction int")


def test_binary_metrics_of_eight(eight):
    r = cl.binary_metrics(eight, ["run_id", "fold"]).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (3, 2, 1, 2)
    assert r.accuracy == pytest.approx(0.625)
    assert r.precision == pytest.approx(0.6)
    assert r.recall == pytest.approx(0.75)
    assert r.specificity == pytest.approx(0.5)
    assert r.f1 == pytest.approx(0.666667, abs=1e-6)
    assert r.balanced_accuracy == pytest.approx(0.625)
    assert r.mcc == pytest.approx(0.258199, abs=1e-6)


def test_cost_threshold_of_eight_in_two_folds(eight):
    twice = eight.union(eight.withColumn("fold", F.lit(1)))
    r = cl.cost_threshold(twice, [4.0]).first()
    assert (r.n, r.threshold, r.mean_cost, r.mean_cost_at_half) == (16, 0.325, 0.25, 0.75)
    assert cl.cost_threshold(eight, [4.0]).first().mean_cost is None


def test_curves_of_eight(eight):
    by = ["run_id", "fold"]
    pts = cu.curve_points(eight, by)
    roc = sorted((r.fpr, r.tpr) for r in cu.roc_curve(pts, by).collect())
    want = [(0, 0), (0, 0.25), (0.25, 0.5), (0.5, 0.75), (0.5, 1), (0.75, 1), (1, 1)]
    assert [v for p in roc for v in p] == pytest.approx([v for p in want for v in p])
    assert cu.auc_roc(pts, by).first().auc_roc == pytest.approx(0.75)
    assert cu.auc_pr(pts, by).first().auc_pr == pytest.approx(0.775)
    assert cu.average_precision(pts, by).first().average_precision == pytest.approx(0.733333, abs=1e-6)
    assert cu.binned_auc_roc(pts, by).first().auc_roc == pytest.approx(0.75)


def test_roc_grid_of_eight(eight):
    by = ["run_id", "fold"]
    grid = cu.roc_on_grid(cu.curve_points(eight, by), by, n_points=5)
    tpr = [r.tpr for r in grid.orderBy("j").collect()]
    assert tpr == pytest.approx([0, 0.5, 1, 1, 1])


def test_calibration_two_bins(eight):
    rows = cu.calibration_curve(eight, ["run_id"], bins=2).orderBy("bin").collect()
    assert [(r.bin, r.n) for r in rows] == [(0, 3), (1, 5)]
    assert rows[0].mean_score == pytest.approx(0.266667, abs=1e-6)
    assert rows[0].positive_rate == pytest.approx(0.333333, abs=1e-6)
    assert rows[1].mean_score == pytest.approx(0.74)
    assert rows[1].positive_rate == pytest.approx(0.6)


def test_confusion_matrix_keeps_empty_cells(spark):
    df = spark.createDataFrame([(1, 1, 0.9, 1), (1, 1, 0.8, 1)], "run_id long, label int, score double, prediction int")
    cells = {(r.actual, r.predicted): (r.n, r.share_of_actual) for r in cl.confusion_matrix(df, ["run_id"]).collect()}
    assert cells == {(0, 0): (0, 0.0), (0, 1): (0, 0.0), (1, 0): (0, 0.0), (1, 1): (2, 1.0)}


def test_constant_prediction_and_huge_counts(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 0, 1), (1, 1, 1)], "g long, label int, prediction int")
    r = cl.binary_metrics(df, ["g"]).first()
    assert (r.recall, r.specificity, r.mcc) == (1.0, 0.0, 0.0)
    big = spark.range(1).select(matthews(F.lit(30000), F.lit(30000), F.lit(30000), F.lit(30000)).alias("m")).first()
    assert big.m == 0.0


def test_threshold_sweep_matches_brute_force(eight):
    sweep = {round(r.threshold, 6): r for r in cl.threshold_sweep(eight, ["run_id"]).collect()}
    assert len(sweep) == 37
    for i in range(2, 39):
        t = i / 40
        tp = sum(1 for y, s in EIGHT if s >= t and y == 1)
        fp = sum(1 for y, s in EIGHT if s >= t and y == 0)
        assert (sweep[round(t, 6)].tp, sweep[round(t, 6)].fp) == (tp, fp)
    best = cl.best_threshold(cl.threshold_sweep(eight, ["run_id"]), ["run_id"]).first()
    assert best.f1_at_half == pytest.approx(2 * 0.6 * 0.75 / 1.35)


def test_metric_summary_golden(spark):
    df = spark.createDataFrame([(1, "auc", v) for v in [0.58, 0.59, 0.57, 0.60, 0.56]], "run_id long, metric string, value double")
    r = su.metric_summary(df, ["run_id", "metric"]).first()
    assert r.mean == pytest.approx(0.58)
    assert r.std == pytest.approx(0.015811, abs=1e-6)
    assert r.cv_pct == pytest.approx(2.726101, abs=1e-6)
    assert r.ci_high - r.mean == pytest.approx(0.019632, abs=1e-6)
    one = su.metric_summary(df.limit(1), ["run_id", "metric"]).first()
    assert one.std is None and one.ci_low is None


def test_t_values(spark):
    row = spark.range(1).select(*[t_critical_975(F.lit(d)).alias(f"t{d}") for d in (1, 4, 9, 30, 60)]).first()
    assert row.t1 == pytest.approx(12.706205)
    assert row.t4 == pytest.approx(2.776445)
    assert row.t9 == pytest.approx(2.262157)
    assert row.t30 == pytest.approx(2.042272)
    assert row.t60 == pytest.approx(2.000298, abs=1e-5)


def test_cochran(spark):
    df = spark.createDataFrame([(1000,), (10000,), (39263800,)], "n long")
    assert [r.m for r in df.select(sa.cochran_sample_size("n").alias("m")).collect()] == [906, 4900, 9602]


def test_quotas(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 95), ("c", 5)], "stratum string, n_pop long")
    got = {r.stratum: (r.quota, r.step) for r in sa.allocate_quotas(sizes, n=100, floor=20).collect()}
    assert got == {"a": (90, 10), "b": (20, 4), "c": (5, 1)}


def test_systematic_draw_keeps_ranks_2_5_8(spark):
    import datetime as dt

    rows = [("s", i, dt.datetime(2024, 1, 1, 0, i)) for i in range(1, 11)]
    df = spark.createDataFrame(rows, "stratum string, trip_id long, tpep_pickup_datetime timestamp_ntz")
    plan = spark.createDataFrame([("s", 3, 3)], "stratum string, quota long, step long")
    got = sa.systematic_sample(df, plan, ["stratum"], ["tpep_pickup_datetime", "trip_id"], start=F.lit(1))
    assert sorted(r.trip_id for r in got.collect()) == [2, 5, 8]


def test_folds_of_one_cell(spark):
    import datetime as dt

    rows = [("s", 1, i, dt.datetime(2024, 1, 1, 0, i), 1, 2, 10.0 + i, 1.0) for i in range(7)]
    df = spark.createDataFrame(
        rows, "stratum string, label int, trip_id long, tpep_pickup_datetime timestamp_ntz, PULocationID long, DOLocationID long, fare_amount double, trip_distance double"
    )
    sizes = {r.fold: r.n for r in fo.fold_sizes(fo.assign_folds(df, ["stratum"], "label", k=5)).collect()}
    assert sizes == {0: 1, 1: 2, 2: 2, 3: 1, 4: 1}


def test_label_rule(spark):
    df = spark.createDataFrame([(2.0, 10.0), (1.12, 5.60), (None, 10.0)], "tip_amount double, fare_amount double")
    assert [r.label for r in df.select(pr.ratio_label("tip_amount", "fare_amount").alias("label")).collect()] == [0, 1, 0]


def test_rule_bounds(spark):
    import datetime as dt

    # Made-up trips, each sitting on one rule's boundary.
    base = dict(fare_amount=10.0, trip_distance=1.0, RatecodeID=1.0, PULocationID=4, payment_type=1)
    t0 = dt.datetime(2024, 5, 1, 12, 0)
    t1 = dt.datetime(2024, 5, 1, 12, 30)
    cases = [
        dict(base, fare_amount=0.0),
        dict(base, trip_distance=0.0),
        dict(base, trip_distance=200.0),
        dict(base, RatecodeID=99.0),
        dict(base, PULocationID=None),
        dict(base, payment_type=None),
    ]
    rows = [(i, c["fare_amount"], c["trip_distance"], c["RatecodeID"], c["PULocationID"], c["payment_type"], t0, t1) for i, c in enumerate(cases)]
    rows.append((100, 10.0, 1.0, None, 4, 1, t0, t1))
    rows.append((101, 10.0, 1.0, 1.0, 4, 1, t0, t0))
    rows.append((102, 10.0, 1.0, 1.0, 4, 1, dt.datetime(2023, 12, 31, 23, 0), t1))
    df = spark.createDataFrame(
        rows, "trip_id long, fare_amount double, trip_distance double, RatecodeID double, PULocationID long, payment_type long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    )
    kept = [r.trip_id for r in pr.quality_filter(df).collect()]
    assert kept == [100]
    dur = pr.range_filter(df.withColumn("d", F.lit(180.0)), "d", 0, 180)
    assert dur.count() == 0


def test_duration_is_wall_clock(spark):
    df = spark.sql("select timestamp_ntz'2024-03-10 01:50:00' tpep_pickup_datetime, timestamp_ntz'2024-03-10 03:10:00' tpep_dropoff_datetime")
    assert df.select(pr.duration_minutes().alias("d")).first().d == 80.0


def test_whole_table_groups(eight):
    pts = cu.curve_points(eight, [])
    assert cu.auc_roc(pts, []).first().auc_roc == pytest.approx(0.75)
    assert cu.auc_pr(pts, []).first().auc_pr == pytest.approx(0.775)
    rows = cu.calibration_curve(eight, [], bins=2).orderBy("bin").collect()
    assert [r.n for r in rows] == [3, 5]
    band = cu.mean_roc_band(cu.curve_points(eight, ["fold"]), [], "fold", 5).orderBy("j").collect()
    assert [r.mean_tpr for r in band] == pytest.approx([0, 0.5, 1, 1, 1])
    assert cl.threshold_sweep(eight, []).count() == 37


def test_portable_hash_matches_duckdb(spark):
    import duckdb

    ids = [0, 1, 7, 123456789, 2**40 + 3]
    df = spark.createDataFrame([(i,) for i in ids], "trip_id long")
    got = {r.trip_id: r.h for r in df.select("trip_id", fo.content_hash(["trip_id"], 42, portable=True).alias("h")).collect()}
    con = duckdb.connect()
    for i in ids:
        want = con.execute(f"SELECT CAST(concat('0x', substr(md5('{i}:42'), 1, 8)) AS BIGINT)").fetchone()[0]
        assert got[i] == want


def test_portable_folds_follow_the_size_law(spark):
    import datetime as dt

    rows = [("s", i % 2, i, dt.datetime(2024, 1, 1, 0, i % 60), 1, 2, 10.0 + i, 1.0) for i in range(23)]
    df = spark.createDataFrame(
        rows, "stratum string, label int, trip_id long, tpep_pickup_datetime timestamp_ntz, PULocationID long, DOLocationID long, fare_amount double, trip_distance double"
    )
    folded = fo.assign_folds(df, ["stratum"], "label", k=5, portable=True)
    sizes = {(r.label, r.fold): r.n for r in folded.groupBy("label", "fold").count().withColumnRenamed("count", "n").collect()}
    for label, n in ((0, 12), (1, 11)):
        for f in range(5):
            want = n // 5 if f == 0 else ((n - f) // 5 + 1 if f <= n else 0)
            assert sizes.get((label, f), 0) == want
