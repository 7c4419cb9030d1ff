"""Every job with a reference SQL statement returns the same rows as DuckDB over the same
tables: the small scale and the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from foldwise.plans import modeling, streams, study, study_sql, trips, trips_sql
from tests.oracle import assert_same, duck

CASES = {
    "ingest_trip_months": (trips.ingest_trip_months, trips_sql.INGEST_TRIP_MONTHS_SQL),
    "repeated_trip_report": (trips.repeated_trip_report, trips_sql.REPEATED_TRIP_REPORT_SQL),
    "rule_failure_counts": (trips.rule_failure_counts, trips_sql.RULE_FAILURE_COUNTS_SQL),
    "retention_report": (trips.retention_report, trips_sql.RETENTION_REPORT_SQL),
    "build_clean_trips": (trips.build_clean_trips, trips_sql.BUILD_CLEAN_TRIPS_SQL),
    "trip_preview": (trips.trip_preview, trips_sql.TRIP_PREVIEW_SQL),
    "stratum_profile": (trips.stratum_profile, trips_sql.STRATUM_PROFILE_SQL),
    "smallest_stratum": (trips.smallest_stratum, trips_sql.SMALLEST_STRATUM_SQL),
    "stratum_month_profile": (trips.stratum_month_profile, trips_sql.STRATUM_MONTH_PROFILE_SQL),
    "trip_amount_quantiles": (trips.trip_amount_quantiles, trips_sql.TRIP_AMOUNT_QUANTILES_SQL),
    "pickup_rank_in_stratum": (trips.pickup_rank_in_stratum, trips_sql.PICKUP_RANK_IN_STRATUM_SQL),
    "trip_time_features": (trips.trip_time_features, trips_sql.TRIP_TIME_FEATURES_SQL),
    "cochran_sample_size": (trips.cochran_sample_size, trips_sql.COCHRAN_SAMPLE_SIZE_SQL),
    "allocate_quotas": (trips.allocate_quotas, trips_sql.ALLOCATE_QUOTAS_SQL),
    "draw_stratified_sample": (trips.draw_stratified_sample, trips_sql.DRAW_STRATIFIED_SAMPLE_SQL),
    "sample_representativeness": (trips.sample_representativeness, trips_sql.SAMPLE_REPRESENTATIVENESS_SQL),
    "representativeness_long": (trips.representativeness_long, trips_sql.REPRESENTATIVENESS_LONG_SQL),
    "sample_feature_balance": (trips.sample_feature_balance, trips_sql.SAMPLE_FEATURE_BALANCE_SQL),
    "build_supervised_set": (trips.build_supervised_set, trips_sql.BUILD_SUPERVISED_SET_SQL),
    "class_balance": (trips.class_balance, trips_sql.CLASS_BALANCE_SQL),
    "label_rate_by_stratum": (trips.label_rate_by_stratum, trips_sql.LABEL_RATE_BY_STRATUM_SQL),
    "k_tradeoff": (trips.k_tradeoff, trips_sql.K_TRADEOFF_SQL),
    "fold_sizes": (trips.fold_sizes, trips_sql.FOLD_SIZES_SQL),
    "fold_class_counts": (trips.fold_class_counts, trips_sql.FOLD_CLASS_COUNTS_SQL),
    "fold_class_balance": (trips.fold_class_balance, trips_sql.FOLD_CLASS_BALANCE_SQL),
    "fold_composition": (trips.fold_composition, trips_sql.FOLD_COMPOSITION_SQL),
    "audit_folds": (trips.audit_folds, trips_sql.AUDIT_FOLDS_SQL),
    "index_zone_categories": (modeling.index_zone_categories, trips_sql.INDEX_ZONE_CATEGORIES_SQL),
    "stream_clean_trips": (streams.stream_clean_trips, trips_sql.BUILD_CLEAN_TRIPS_SQL),
    "stream_stratum_counts": (streams.stream_stratum_counts, trips_sql.STRATUM_PROFILE_SQL),
    "stream_prediction_confusion": (streams.stream_prediction_confusion, study_sql.STREAM_PREDICTION_CONFUSION_SQL),
    "stream_fold_metric_summary": (streams.stream_fold_metric_summary, study_sql.METRIC_SUMMARY_SQL),
}
for _name in [n[:-4].lower() for n in dir(study_sql) if n.endswith("_SQL") and not n.startswith("STREAM_")]:
    CASES[_name] = (getattr(study, _name), getattr(study_sql, _name.upper() + "_SQL"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), duck(small_dir), sql)


ODD = [
    "ingest_trip_months", "repeated_trip_report", "rule_failure_counts", "build_clean_trips", "stratum_profile",
    "trip_amount_quantiles", "draw_stratified_sample", "build_supervised_set", "fold_sizes",
    "auc_roc_by_fold", "auc_pr_by_fold", "binary_metrics_by_fold", "calibration_curve", "threshold_sweep",
    "metric_summary", "metric_box_summary", "importance_stability", "run_leaderboard", "prediction_fold_audit",
    "fold_score_shift", "metrics_by_slice", "rerun_spread", "find_incomplete_folds", "choose_cost_threshold",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables_match_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
