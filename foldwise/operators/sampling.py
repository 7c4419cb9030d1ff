"""Stratified sampling: sizes, proportional quotas, the systematic draw and its check."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.ranking import time_bucket, two_pass_rank
from foldwise.storage import materialize


def stratum_sizes(df: DataFrame, strata: list[str], count_col: str = "n_pop") -> DataFrame:
    """Rows per stratum, repeats counted."""
    return df.groupBy(*strata).agg(F.count(F.lit(1)).alias(count_col))


def with_shares(sizes: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Each row's share of the table total. The table is bounded by the number of strata, so a
    window over all of it is one small task."""
    total = F.sum(count_col).over(Window.partitionBy())
    return sizes.withColumn(share_col, F.when(total == 0, F.lit(0.0)).otherwise(F.col(count_col) / total))


def cochran_n0(z: float = 1.96, p: float = 0.5, e: float = 0.01) -> Fraction:
    """Cochran's infinite-population size z^2 p (1 - p) / e^2, exact for decimal inputs."""
    zf, pf, ef = (Fraction(str(x)) for x in (z, p, e))
    return zf * zf * pf * (1 - pf) / (ef * ef)


def cochran_sample_size(n_pop: str, z: float = 1.96, p: float = 0.5, e: float = 0.01) -> Column:
    """ceil(n0 / (1 + (n0 - 1) / N)) in exact integer arithmetic: with n0 = a / b it is
    ceil(a N / (b N + a - b)), computed as a long ceiling division (an overflow fails under
    ANSI mode rather than rounding)."""
    n0 = cochran_n0(z, p, e)
    a, b = n0.numerator, n0.denominator
    big_n = f"CAST(`{n_pop}` AS BIGINT)"
    den = f"({b} * {big_n} + {a - b})"
    return F.expr(f"CASE WHEN {big_n} <= 0 THEN CAST(0 AS BIGINT) ELSE ({a} * {big_n} + {den} - 1) div {den} END")


def allocate_quotas(sizes: DataFrame, count_col: str = "n_pop", n: int = 80000, floor: int = 200) -> DataFrame:
    """quota = min(N_h, max(floor, ceil(n N_h / N))) and step = max(1, N_h div quota).

    Integer arithmetic throughout; quotas may sum to more than n.
    """
    nh = F.col(count_col).cast("long")
    with_total = sizes.withColumn("__total", F.sum(count_col).over(Window.partitionBy()).cast("long"))
    share_ceil = F.expr(f"({int(n)} * CAST(`{count_col}` AS BIGINT) + __total - 1) div __total")
    quota = F.least(nh, F.greatest(F.lit(floor).cast("long"), share_ceil))
    return (
        with_total.withColumn("quota", quota.cast("long"))
        .withColumn(
            "step",
            F.greatest(
                F.lit(1).cast("long"),
                F.when(F.col("quota") > 0, F.expr(f"CAST(`{count_col}` AS BIGINT) div quota")).otherwise(F.lit(1)),
            ).cast("long"),
        )
        .drop("__total")
    )


def systematic_sample(
    df: DataFrame,
    plan: DataFrame,
    strata: list[str],
    order_by: list[str],
    start: Column | None = None,
    bucket: Column | None = None,
    counts: DataFrame | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Keep exactly ``quota`` rows per stratum: in ``order_by`` order, the ranks
    start + 1 + j * step for j < quota.

    ``plan`` holds (strata..., quota, step). ``start`` is a Column over the plan's columns
    (default 0); it must lie in [0, step). Ranks come from the two-pass rank, split by an
    hourly time bucket of the first ordering column, so no task holds a whole stratum.
    ``counts`` are the rows per stratum and bucket when already computed (``bucket_counts``
    with the same bucket). With ``flag_col`` every row is kept and the column says whether it
    is drawn, so population and sample can be summarised in the same pass.
    """
    bucket = bucket if bucket is not None else time_bucket(order_by[0])
    ranked = two_pass_rank(df, strata, order_by, bucket, rank_col="__rank", counts=counts)
    steps = plan.select(*strata, "quota", "step", (start if start is not None else F.lit(0)).cast("long").alias("__start"))
    offset = F.col("__rank") - 1 - F.col("__start")
    keep = (F.pmod(offset, F.col("step")) == 0) & (offset >= 0) & (
        F.col("__rank") <= F.col("__start") + 1 + F.col("step") * (F.col("quota") - 1)
    )
    cols = df.columns
    joined = ranked.join(steps, on=strata, how="inner")
    if flag_col:
        return joined.select(*cols, keep.alias(flag_col))
    return joined.filter(keep).select(*cols)


def fetch_rows(df: DataFrame, picks: DataFrame, key: list[str], times: str) -> DataFrame:
    """The rows of ``df`` whose key is in ``picks``, each emitted ``picks[times]`` times.

    ``picks`` must have a known small bound (a sample's keys): it is broadcast, so the
    semi-join streams ``df`` without shuffling it. Rows equal on ``key`` must be copies: they
    are collapsed (partial aggregation, so a key repeated on a huge number of rows is cheap)
    before being re-emitted."""
    cols = df.columns
    others = [c for c in cols if c not in key]
    hits = df.join(F.broadcast(picks.select(*key)), on=key, how="left_semi")
    rows = hits.groupBy(*key).agg(*[F.first(c).alias(c) for c in others])
    return rows.join(picks.select(*key, times), on=key, how="inner").select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times).cast("long"))).alias("__i")
    ).select(*cols)


def hashed_start(strata: list[str], seed: int) -> Column:
    """A reproducible phase in [0, step) per stratum."""
    return F.pmod(F.xxhash64(*[F.col(s) for s in strata], F.lit(seed)), F.col("step"))


def representativeness(pop_sizes: DataFrame, sample_sizes: DataFrame, strata: list[str]) -> DataFrame:
    """Per stratum: population and sample rows, both shares, their absolute difference and
    the largest difference over all strata. Strata absent from the sample count 0."""
    joined = pop_sizes.join(sample_sizes, on=strata, how="left").withColumn(
        "n_sample", F.coalesce(F.col("n_sample"), F.lit(0).cast("long"))
    )
    everything = Window.partitionBy()
    pop_total = F.sum("n_pop").over(everything)
    sample_total = F.sum("n_sample").over(everything)
    out = (
        joined.withColumn("share_pop", F.when(pop_total == 0, 0.0).otherwise(F.col("n_pop") / pop_total))
        .withColumn("share_sample", F.when(sample_total == 0, 0.0).otherwise(F.col("n_sample") / sample_total))
        .withColumn("abs_err", F.abs(F.col("share_pop") - F.col("share_sample")))
    )
    return out.withColumn("max_abs_err", F.max("abs_err").over(everything))


def uniform_from_hash(cols: list[Column], seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a 64-bit hash of ``cols``."""
    h = F.xxhash64(*cols, F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def may_match(df: DataFrame, keys: DataFrame, key: list[str], log2_bits: int = 26) -> DataFrame:
    """The rows of ``df`` whose key may be in ``keys``: all that are, and few others.

    The keys' hashes set bits in a table of at most ``2**log2_bits / 64`` rows, which is broadcast
    however many keys there are. So a join after this shuffles only rows that it is likely to need."""
    place = F.xxhash64(*key).bitwiseAND(F.lit((1 << log2_bits) - 1))
    word = F.shiftright(place, 6).alias("__word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    bits = keys.select(word, bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    return df.select("*", word).join(F.broadcast(bits), "__word").filter(F.col("__bits").bitwiseAND(bit) != 0).select(df.columns)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str], chunk_rows: int = 100_000) -> DataFrame:
    """Keep each row with probability ``fraction``; rows equal on ``key`` must be copies, and key
    columns are never null.

    Copy i = 1..c of a key is kept when a hash of (key, i, seed) falls below ``fraction``, so each
    copy is decided for itself and the result never depends on how the input is partitioned. A
    key that occurs once is decided where its row is. Repeated keys are collapsed to a row and a
    count, and their copies decided in chunks of at most ``chunk_rows`` that spread over tasks.
    fraction 1 keeps every row.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    if fraction == 1:
        return df
    keys = [F.col(k) for k in key]

    def kept(copy: Column) -> Column:
        return uniform_from_hash([*keys, copy.cast("long")], seed) < fraction

    repeated = materialize(df.groupBy(*key).agg(F.count(F.lit(1)).alias("__c")).filter("__c > 1").select(*key), "repeated-keys")
    once = df.filter(kept(F.lit(1))).join(repeated, key, "left_anti")
    others = [F.first(c).alias(c) for c in df.columns if c not in key]
    copies = may_match(df, repeated, key).join(repeated, key).groupBy(*key).agg(F.count(F.lit(1)).alias("__c"), *others)
    chunks = copies.withColumn("__lo", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__c"), F.lit(chunk_rows).cast("long")))).repartition(*key, "__lo")
    numbered = chunks.withColumn("__i", F.explode(F.sequence("__lo", F.least(F.col("__c"), F.col("__lo") + (chunk_rows - 1)))))
    return once.select(df.columns).union(numbered.filter(kept(F.col("__i"))).select(df.columns))
