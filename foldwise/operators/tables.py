"""Attaching per-group values to rows.

With group keys this is an equi-join. For a whole-table group (no keys) a join would be a
cross join with a one-row table (Spark plans a nested-loop join even on a constant key), so
the values enter as one scalar subquery instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, per_group: DataFrame, by: list[str], cols: list[str], how: str = "inner") -> DataFrame:
    """Add ``cols`` of ``per_group`` (one row per group of ``by``) to every row of ``df``."""
    if by:
        return df.join(per_group.select(*by, *cols), on=by, how=how)
    packed = per_group.select(F.struct(*cols).alias("__g")).scalar()
    out = df.withColumn("__g", packed)
    if how == "inner":
        out = out.filter(F.col("__g").isNotNull())
    return out.select(*df.columns, *[F.col(f"__g.{c}").alias(c) for c in cols])
