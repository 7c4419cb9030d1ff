"""Evaluation operators against MLlib and brute force on the study store."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from foldwise.operators import curves as cu
from foldwise.operators.quantiles import approx_quantiles
from foldwise.sources import study as st


@pytest.fixture(scope="module")
def preds(spark, mid_dir):
    return st.predictions(spark, mid_dir).filter(F.col("score").isNotNull()).cache()


def test_auc_matches_mllib(spark, preds):
    by = ["run_id", "fold"]
    pts = cu.curve_points(preds, by)
    ours = {(r.run_id, r.fold): r.auc_roc for r in cu.auc_roc(pts, by).collect()}
    ours_pr = {(r.run_id, r.fold): r.auc_pr for r in cu.auc_pr(pts, by).collect()}
    keys = sorted(ours)[:4]
    for run_id, fold in keys:
        part = preds.filter((F.col("run_id") == run_id) & (F.col("fold") == fold)).select(
            F.col("label").cast("double").alias("label"), F.col("score").alias("rawPrediction")
        )
        roc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(part)
        pr = BinaryClassificationEvaluator(metricName="areaUnderPR", numBins=0).evaluate(part)
        assert ours[(run_id, fold)] == pytest.approx(roc, abs=1e-12)
        assert ours_pr[(run_id, fold)] == pytest.approx(pr, abs=1e-12)


def test_binned_auc_within_tolerance(preds):
    by = ["run_id", "fold"]
    pts = cu.curve_points(preds, by)
    exact = {(r.run_id, r.fold): r.auc_roc for r in cu.auc_roc(pts, by).collect()}
    coarse = {(r.run_id, r.fold): r.auc_roc for r in cu.binned_auc_roc(pts, by, max_bins=50).collect()}
    assert set(coarse) == {k for k, v in exact.items() if v is not None}
    for k, v in coarse.items():
        assert abs(v - exact[k]) <= 0.005


def test_mean_roc_band_matches_numpy(preds):
    by = ["run_id"]
    band = cu.mean_roc_band(cu.curve_points(preds, ["run_id", "fold"]), by, "fold", 200)
    run_id = band.select(F.min("run_id")).first()[0]
    got = {r.j: r.mean_tpr for r in band.filter(F.col("run_id") == run_id).collect()}
    grid = np.linspace(0, 1, 200)
    curves = []
    rows = preds.filter(F.col("run_id") == run_id).select("fold", "label", "score").collect()
    for fold in sorted({r.fold for r in rows}):
        y = np.array([r.label for r in rows if r.fold == fold])
        s = np.array([r.score for r in rows if r.fold == fold])
        if y.min() == y.max():
            continue
        order = np.argsort(-s, kind="mergesort")
        y, s = y[order], s[order]
        distinct = np.r_[np.where(np.diff(s))[0], len(s) - 1]
        tps = np.cumsum(y)[distinct]
        fps = (1 + distinct) - tps
        fpr = np.r_[0, fps / fps[-1]]
        tpr = np.r_[0, tps / tps[-1]]
        t = np.interp(grid, fpr, tpr)
        t[0] = 0.0
        curves.append(t)
    want = np.mean(curves, axis=0)
    for j in range(200):
        assert got[j] == pytest.approx(want[j], abs=1e-9)


def test_approx_deciles_within_rank_error(preds):
    got = approx_quantiles(preds, ["run_id"], "score", [0.1, 0.5, 0.9], accuracy=10000).collect()
    by_run = {}
    for r in preds.select("run_id", "score").collect():
        by_run.setdefault(r.run_id, []).append(r.score)
    for r in got:
        v = np.array(by_run[r.run_id])
        n = len(v)
        assert (v < r.value).sum() <= (r.q + 0.001) * n
        assert (v <= r.value).sum() >= (r.q - 0.001) * n


def test_score_density_matches_numpy(preds):
    dens = cu.kernel_density(preds, ["run_id", "label"], "score", 200, cut=3.0)
    run_id = preds.select(F.min("run_id")).first()[0]
    got = {r.j: (r.x, r.density) for r in dens.filter((F.col("run_id") == run_id) & (F.col("label") == 1)).collect()}
    v = np.array([r.score for r in preds.filter((F.col("run_id") == run_id) & (F.col("label") == 1)).collect()])
    h = v.std(ddof=1) * len(v) ** (-0.2)
    xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    want = np.exp(-((xs[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
    for j in (0, 57, 123, 199):
        assert got[j][0] == pytest.approx(xs[j], rel=1e-9)
        assert got[j][1] == pytest.approx(want[j], rel=1e-7)


def test_evaluation_report_on_odd_tables(spark, odd_dir):
    from foldwise.plans import reports

    rows = reports.evaluation_report(spark, odd_dir).collect()
    runs = {r.run_id for r in st.predictions(spark, odd_dir).select("run_id").distinct().collect()}
    assert {r.run_id for r in rows} == runs
    for r in rows:
        assert 0 <= r.prevalence <= 1 and 0 <= r.pooled_auc_roc <= 1 and 0 <= r.calibration_error <= 1
