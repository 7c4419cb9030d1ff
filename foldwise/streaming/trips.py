"""Streaming trip cleaning and running stratum counts.

Each feed layout is its own stream with its own physical schema; rows are conformed, tested
with the quality rules and stratified exactly as in the batch jobs, so the final result
equals the batch clean table whatever the batch boundaries. Pickups outside the study year
are dropped by the year rule however late they arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.operators import prepare as pr
from foldwise.sources import trips as src
from foldwise.streaming.snapshots import latest_snapshot, start_snapshots


def layout_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder`` (names matching ``file_glob``), read
    with ``schema`` (the layout's physical schema), or with the schema of the files already
    there when none is given."""
    schema = schema or spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def clean_trip_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], files_per_batch: int | None = None) -> DataFrame:
    """Conformed, cleaned and stratified trips from every layout stream.

    ``sources`` maps a layout name to (folder, file glob)."""
    frames = [
        src.conform_schema(layout_stream(spark, folder, glob, files_per_batch))
        for folder, glob in sources.values()
    ]
    unioned = reduce(lambda a, b: a.unionByName(b), frames)
    return pr.stratify(pr.quality_filter(unioned))


def feed_sources(data_dir: str) -> dict[str, tuple[str, str]]:
    """Each layout's table in ``data_dir``, a file or a folder of them, as its own source. The
    final ``*`` makes the path a pattern, which a stream accepts for a single file too."""
    return {name: (f"{data_dir}/{name}.parquet*", "*.parquet") for name in src.TRIP_LAYOUTS}


def run_clean_trips(
    spark: SparkSession, sources: dict[str, tuple[str, str]], output_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append clean trips to ``output_dir`` until every available file is read; the file sink
    and the checkpoint make the appends exactly-once across restarts."""
    query = (
        clean_trip_stream(spark, sources, files_per_batch)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_dir)


def run_stratum_counts(
    spark: SparkSession, sources: dict[str, tuple[str, str]], snapshot_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running rows per stratum (state kept in the checkpoint) and each stratum's share of
    the rows so far."""
    counts = clean_trip_stream(spark, sources, files_per_batch).groupBy("stratum").agg(F.count(F.lit(1)).alias("n_pop"))
    start_snapshots(counts, snapshot_dir, checkpoint).awaitTermination()
    return stratum_shares(latest_snapshot(spark, snapshot_dir, ["stratum"]))


def stratum_shares(counts: DataFrame) -> DataFrame:
    total = F.sum("n_pop").over(Window.partitionBy())
    return counts.select("stratum", F.col("n_pop").cast("long").alias("n_pop"), (F.col("n_pop") / total).alias("share"))
