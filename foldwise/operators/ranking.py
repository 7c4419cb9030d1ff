"""Exact ranks and running sums within groups, without a one-task window per group.

A plain ``row_number().over(Window.partitionBy(g).orderBy(k))`` sends every row of a group
to one task. With a handful of skewed groups (a stratum can hold a third of all rows) that
task is the whole job. Both operators here split each group by a *bucket* that never
decreases along the sort order (a time bucket, the top bits of a hash, a score band):

1. count (or sum) per group and bucket: a small table of groups x buckets;
2. an exclusive running sum over that small table gives each bucket's offset;
3. rank (or sum) within group and bucket, where each task holds one bucket;
4. add the offset, joined back on (group, bucket).

The result equals the plain window exactly, whatever the bucket, as long as the bucket is
monotone in the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_OFFSET = "__offset"
BUCKET_COL = _BUCKET
COUNT_COL = "__n"


def _sort_keys(cols: list[str | Column]) -> list[Column]:
    """Strings sort ascending; Columns keep the direction they carry (``.desc()``)."""
    return [F.col(c).asc() if isinstance(c, str) else c for c in cols]


def two_pass_rank(
    df: DataFrame,
    by: list[str],
    order_by: list[str | Column],
    bucket: Column,
    rank_col: str = "rank",
    bucket_descending: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_col``: position 1..n of each row within ``by``, in ``order_by`` order.

    ``order_by`` holds column names (ascending) or sort Columns such as ``F.col("x").desc()``.
    ``bucket`` must never decrease along that order (never increase with
    ``bucket_descending``). Rows equal on ``order_by`` get consecutive ranks in arbitrary
    order, so the sort keys should end with a tiebreak when that matters. With ``by`` empty
    the offsets window runs over the buckets only, a table bounded by the bucket count.

    ``counts`` may hold the rows per (by..., BUCKET_COL) in COUNT_COL when the caller has
    them already (see ``bucket_counts``), which saves a pass over ``df``.
    """
    keyed = df.withColumn(_BUCKET, bucket)
    keys = by + [_BUCKET]
    bucket_order = F.col(_BUCKET).desc() if bucket_descending else F.col(_BUCKET).asc()
    per_bucket = counts if counts is not None else bucket_counts(df, by, bucket)
    offsets = (
        per_bucket.select(*keys, COUNT_COL)
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum(COUNT_COL).over(
                    Window.partitionBy(*by).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop(COUNT_COL)
    )
    within = keyed.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*_sort_keys(order_by)))
    )
    return within.join(offsets, on=keys, how="inner").select(
        *df.columns, (F.col(_OFFSET) + F.col("__rn")).cast("long").alias(rank_col)
    )


def bucket_counts(df: DataFrame, by: list[str], bucket: Column) -> DataFrame:
    """Rows per group and bucket: (by..., BUCKET_COL, COUNT_COL), a table of groups x buckets."""
    return df.groupBy(*by, bucket.alias(_BUCKET)).agg(F.count(F.lit(1)).alias(COUNT_COL))


def running_totals(
    df: DataFrame,
    by: list[str],
    order_col: str,
    values: dict[str, str],
    bucket: Column,
    descending: bool = False,
) -> DataFrame:
    """Add inclusive running sums: for each row, the sum of ``values`` over the rows of its
    group whose ``order_col`` comes at or before its own.

    ``df`` should hold one row per group and distinct ``order_col`` value (aggregate first),
    so ties need no tiebreak. ``values`` maps output column -> input column.
    """
    keyed = df.withColumn(_BUCKET, bucket)
    keys = by + [_BUCKET]
    bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    totals = keyed.groupBy(*keys).agg(*[F.sum(src).alias(f"__t_{out}") for out, src in values.items()])
    before = Window.partitionBy(*by).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"__t_{out}").over(before), F.lit(0)).alias(f"__o_{out}") for out in values],
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = keyed.select("*", *[F.sum(src).over(upto).alias(f"__w_{out}") for out, src in values.items()])
    joined = within.join(offsets, on=keys, how="inner")
    return joined.select(*df.columns, *[(F.col(f"__o_{out}") + F.col(f"__w_{out}")).alias(out) for out in values])


def unit_interval_bucket(col: str | Column, buckets: int = 1024) -> Column:
    """Band of a value in [0, 1]: floor(v * buckets), clamped so out-of-range values still
    land in the edge bands (the mapping stays monotone)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.least(F.greatest(F.floor(c * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def time_bucket(col: str | Column, seconds: int = 3600) -> Column:
    """Fixed-width time band of a timestamp (hours by default)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_timestamp(c) / seconds).cast("long")


def hash_bucket(col: str | Column, bits: int = 10) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash: arithmetic shift keeps the order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.shiftright(c, 64 - bits)
