"""Stratified fold assignment and the checks and tables that describe folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ranking import hash_bucket, two_pass_rank

# Fields whose hash orders rows inside a stratum x label cell.
TRIP_HASH_FIELDS = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]


def content_hash(cols: list[str], seed: int = 42, portable: bool = False) -> Column:
    """A hash of the row's fields and the seed: the same on any cluster.

    By default Spark's 64-bit xxhash64. ``portable`` gives a hash other engines can
    reproduce: the first 8 hex digits of the MD5 of the fields written as text and joined by
    ':' with the seed last, read as a non-negative integer below 2^32."""
    if portable:
        text = F.concat_ws(":", *[F.col(c).cast("string") for c in cols], F.lit(str(seed)))
        return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))


def assign_folds(
    df: DataFrame,
    strata: list[str],
    label: str,
    k: int = 5,
    seed: int = 42,
    hash_cols: list[str] = TRIP_HASH_FIELDS,
    tiebreak: list[str] = ["trip_id"],
    fold_col: str = "fold",
    bucket_bits: int = 10,
    portable: bool = False,
) -> DataFrame:
    """fold = rank mod k, ranking rows from 1 within each stratum x label cell by the content
    hash, ties broken by ``tiebreak``.

    With rank from 1, a cell of n rows puts floor((n - f) / k) + 1 rows in fold f >= 1 and
    floor(n / k) in fold 0, so the folds of every cell differ by at most one row and the
    label and strata mix is the same in every fold. Ranks come from the two-pass rank split by
    the top ``bucket_bits`` bits of the hash, so a large cell is spread over 2^bits tasks
    (raise it for cells of billions of rows). ``portable`` orders by the MD5-based hash of
    ``content_hash`` instead of xxhash64.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    hashed = df.withColumn("__h", content_hash(hash_cols, seed, portable))
    bucket = F.shiftright(F.col("__h"), 32 - bucket_bits) if portable else hash_bucket("__h", bucket_bits)
    ranked = two_pass_rank(hashed, strata + [label], ["__h"] + tiebreak, bucket, rank_col="__r")
    return ranked.select(*df.columns, (F.col("__r") % k).cast("int").alias(fold_col))


def fold_split(df: DataFrame, fold: int, fold_col: str = "fold") -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows) for one fold."""
    return df.filter(F.col(fold_col) != fold), df.filter(F.col(fold_col) == fold)


def fold_sizes(df: DataFrame, fold_col: str = "fold") -> DataFrame:
    return df.groupBy(fold_col).agg(F.count(F.lit(1)).alias("n"))


def fold_class_balance(df: DataFrame, label: str = "label", fold_col: str = "fold") -> DataFrame:
    """Positive rate (rounded half up to 4 places) and size per fold."""
    return df.groupBy(fold_col).agg(
        F.round(F.avg(F.col(label).cast("double")), 4).alias("positive_rate"),
        F.count(F.lit(1)).alias("n"),
    )


def fold_class_counts(df: DataFrame, label: str = "label", fold_col: str = "fold") -> DataFrame:
    return df.groupBy(fold_col, label).agg(F.count(F.lit(1)).alias("n"))


def fold_composition(df: DataFrame, strata: str = "stratum", k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Stratum x fold table: each fold column holds 100 x stratum rows / fold rows, rounded
    half up to 2 places, 0 where absent. The pivot values are given, so no extra job runs to
    discover them."""
    cell = df.groupBy(strata, fold_col).agg(F.count(F.lit(1)).alias("__n"))
    fold_total = df.groupBy(fold_col).agg(F.count(F.lit(1)).alias("__fold_n"))
    pct = cell.join(fold_total, on=fold_col).withColumn(
        "__pct", F.round(100.0 * F.col("__n") / F.col("__fold_n"), 2)
    )
    wide = pct.groupBy(strata).pivot(fold_col, list(range(k))).agg(F.first("__pct"))
    return wide.select(
        strata, *[F.coalesce(F.col(str(i)), F.lit(0.0)).cast("double").alias(f"fold_{i}") for i in range(k)]
    )


def audit_folds(source: DataFrame, folded: DataFrame, k: int, fold_col: str = "fold") -> DataFrame:
    """One row checking that the folds are exhaustive and their ids are exactly 0..k-1."""
    n_source = source.agg(F.count(F.lit(1))).scalar()
    per_fold = folded.groupBy(fold_col).agg(F.count(F.lit(1)).alias("__n"))
    summary = per_fold.agg(
        F.sum("__n").cast("long").alias("n_folded"),
        F.count(F.lit(1)).cast("long").alias("n_fold_ids"),
        F.min(fold_col).cast("int").alias("min_fold"),
        F.max(fold_col).cast("int").alias("max_fold"),
        F.count_if(F.col(fold_col).between(0, k - 1)).alias("__in_range"),
    )
    return summary.select(
        n_source.cast("long").alias("n_source"),
        F.coalesce(F.col("n_folded"), F.lit(0).cast("long")).alias("n_folded"),
        (n_source == F.coalesce(F.col("n_folded"), F.lit(0))).alias("sums_match"),
        "n_fold_ids",
        "min_fold",
        "max_fold",
        ((F.col("n_fold_ids") == k) & (F.col("__in_range") == k)).alias("ids_complete"),
        (F.lit(k) - F.col("__in_range")).cast("int").alias("empty_folds"),
    )


def k_tradeoff(sizes: DataFrame, ks: list[int] = [3, 5, 10], count_col: str = "n_pop") -> DataFrame:
    """Per candidate k: fits, training share in percent (one place) and the rows of the
    rarest stratum per fold."""
    smallest = sizes.agg(F.min(count_col)).scalar()
    grid = sizes.sparkSession.range(1).select(F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    return grid.select(
        "k",
        F.col("k").alias("n_fits"),
        F.round(100.0 * (F.col("k") - 1) / F.col("k"), 1).alias("train_pct"),
        F.floor(smallest.cast("double") / F.col("k")).cast("long").alias("min_stratum_per_fold"),
    )
