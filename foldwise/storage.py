"""Writing intermediate and published tables under the shared checkpoint folder.

A table that a plan reads from several branches (a per-score count table, the sample, the
folded set) is written once: Spark reuses a shuffle only between identical sub-plans, and
column pruning makes the branches differ, so without a write each branch would re-scan and
re-shuffle the input. Written layers also cut lineage, so a lost executor costs a re-read,
never a recomputation of the whole chain.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldwise.session import new_output_dir

log = logging.getLogger("foldwise")

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes each query's shuffle files when the query ends.

    Otherwise they stay until the driver collects its garbage, and a job of many written layers
    holds the shuffles of all of them at once.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def materialize(df: DataFrame, name: str = "layer") -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared checkpoint folder and
    return the written table.

    Unlike ``checkpoint()``, which runs the plan once for its action and again to write the
    checkpoint files, this computes the plan once; the columnar files keep statistics, so
    later reads still prune columns and skip row groups."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish(df: DataFrame, name: str, output_dir: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir`` (a new folder under the checkpoint folder by
    default) and return the written table."""
    spark = df.sparkSession
    path = output_dir or new_output_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("wrote %s to %s", name, path)
    return spark.read.parquet(path)
