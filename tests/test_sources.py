"""Schema drift: files with different physical layouts become one canonical table."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from foldwise.sources import trips as src
from tests.oracle import compare


def test_drifting_folder_reads_as_one_table(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="drift-")
    current = pq.read_table(os.path.join(small_dir, "trip_records.parquet"))
    older = pq.read_table(os.path.join(small_dir, "trip_records_v1.parquet"))
    half = current.num_rows // 2
    pq.write_table(older, os.path.join(folder, "2024-01.parquet"))
    pq.write_table(current.slice(0, half), os.path.join(folder, "2024-04.parquet"))
    pq.write_table(current.slice(half), os.path.join(folder, "2024-05.parquet"))
    got = src.scan_drifting_parquet(spark, folder)
    want = src.ingest_trips(spark, src.layout_paths(small_dir))
    assert got.columns == src.TRIP_COLUMNS
    a, b = compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert not a and not b


def test_conform_matches_case_and_keeps_values(spark):
    # Made-up rows: one layout spells a column differently, misses one and carries an extra.
    df = spark.createDataFrame([(1, 2, 3.5, "x")], "trip_id long, PASSENGER_COUNT long, Airport_fee double, extra_col string")
    schema = T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("passenger_count", T.DoubleType()),
                           T.StructField("airport_fee", T.DoubleType()), T.StructField("tolls_amount", T.DoubleType())])
    row = src.conform_schema(df, schema).first()
    assert tuple(row) == (1, 2.0, 3.5, None)
    ambiguous = spark.createDataFrame([(1, 2)], "Fee long, FEE long")
    with pytest.raises(ValueError):
        src.conform_schema(ambiguous, T.StructType([T.StructField("fee", T.LongType())]))


def test_schema_drift_actions(spark, small_dir):
    rows = {(r.source_table, r.canonical_name, r.source_name): r.action for r in src.schema_drift_report(spark, src.layout_paths(small_dir)).collect()}
    assert rows[("trip_records_v1", "passenger_count", "passenger_count")] == "cast"
    assert rows[("trip_records_v1", "airport_fee", "Airport_fee")] == "rename"
    assert rows[("trip_records_v1", "improvement_surcharge", None)] == "missing"
    assert rows[("trip_records_v1", None, "source_batch")] == "drop"
    assert rows[("trip_records", "fare_amount", "fare_amount")] == "keep"


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from foldwise.plans import trips, trips_sql
    from tests.oracle import assert_same, duck

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(trips.build_clean_trips(spark, small_dir), duck(small_dir), trips_sql.BUILD_CLEAN_TRIPS_SQL)
        assert_same(trips.trip_time_features(spark, small_dir), duck(small_dir), trips_sql.TRIP_TIME_FEATURES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
