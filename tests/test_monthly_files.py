"""Folders of monthly trip files in mixed layouts; the trips are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from foldwise.plans.trips import ingest_trip_folder
from foldwise.sources.trips import TRIP_COLUMNS


def _trips(spark, first, n, **columns):
    rows = spark.range(first, first + n).withColumnRenamed("id", "trip_id")
    return rows.withColumns({"tpep_pickup_datetime": F.lit("2024-05-01 10:00:00").cast("timestamp_ntz"), **columns})


def test_first_folder_with_monthly_files_is_read_whole(spark, tmp_path):
    landing, later = tmp_path / "landing", tmp_path / "later"
    may = _trips(spark, 0, 4, passenger_count=F.lit(2).cast("long"), Airport_fee=F.lit(1.5), source_batch=F.lit("b"))
    may.union(may.limit(1)).write.parquet(f"{landing}/old_2024-05.parquet")
    _trips(spark, 10, 3, passenger_count=F.lit(3.0), airport_fee=F.lit(2.5)).write.parquet(f"{landing}/source_table=new/source_month=2024-06")
    _trips(spark, 20, 2, passenger_count=F.lit(4.0)).write.parquet(f"{landing}/source_table=new/source_month=2009-01")
    _trips(spark, 90, 5).write.parquet(f"{landing}/zones.parquet")
    _trips(spark, 50, 5).write.parquet(f"{later}/old_2024-07.parquet")
    (tmp_path / "empty").mkdir()

    table = ingest_trip_folder(spark, [str(tmp_path / "missing"), str(tmp_path / "empty"), str(landing), str(later)])
    assert table.columns == [*TRIP_COLUMNS, "source_table", "source_month"]
    found = table.groupBy("source_table", "source_month", "passenger_count", "airport_fee").count().collect()
    assert {tuple(r) for r in found} == {("old", "2024-05", 2.0, 1.5, 5), ("new", "2024-06", 3.0, 2.5, 3), ("new", "2009-01", 4.0, None, 2)}

    with pytest.raises(FileNotFoundError):
        ingest_trip_folder(spark, [str(tmp_path / "missing"), str(tmp_path / "empty")])
