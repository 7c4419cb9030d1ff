"""Physical plans: filters reach the Parquet scan, only needed columns are read, and no
Python UDF runs in the evaluation path."""

import contextlib
import io

from foldwise.plans import study, trips


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_quality_rules_are_pushed_into_the_scan(spark, small_dir):
    text = plan_text(trips.clean_trips(spark, small_dir))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 2
    for line in pushed:
        assert "GreaterThan(fare_amount,0.0)" in line and "IsNotNull(PULocationID)" in line
        assert "LessThan(tpep_pickup_datetime,2025-01-01T00:00)" in line


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(trips.repeated_trip_report(spark, small_dir))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans and all("fare_amount" not in s for s in scans)


def test_evaluation_has_no_python_udf(spark, small_dir):
    for job in (study.auc_roc_by_fold, study.mean_roc_band, study.calibration_curve, study.threshold_sweep, study.score_density_by_label):
        text = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_no_cross_joins_in_evaluation(spark, small_dir):

    jobs = (study.auc_roc_by_fold, study.mean_roc_band, study.calibration_curve, study.score_density_by_label,
            study.metric_box_summary, study.compare_to_baseline, study.binned_auc_roc, trips.sample_mirrors_population)
    for job in jobs:
        text = plan_text(job(spark, small_dir))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text, job.__name__
