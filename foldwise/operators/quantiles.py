"""Exact and approximate quantiles per group.

Exact quantiles follow the linear-interpolation rule: with the n non-null values of a group
sorted ascending and indexed from 0, quantile q sits at position p = q(n - 1) and is
interpolated between the values at floor(p) and ceil(p).

Spark's ``percentile`` aggregate keeps a map of every distinct value of a group inside one
task. Here the work is spread instead: values are counted per distinct value, running counts
come from the two-pass running sum (banded on a log scale, so no band depends on the data),
and each distinct value then checks which target positions fall in its [first, last] index
range. Memory per task is bounded by one band, not by the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ranking import running_totals
from foldwise.storage import materialize

_LOG_OFFSET = 1100  # log2 of every finite double lies in (-1100, 1100)


def log_band(col: str | Column, per_octave: int = 64) -> Column:
    """A band index that never decreases with the value: 0 for zero, positive bands for
    positive values (``per_octave`` bands per doubling) and mirrored negative bands below."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    safe = F.when(F.isnan(c) | (c == 0), F.lit(1.0)).otherwise(F.abs(c))
    mag = F.floor(F.log2(safe) * per_octave).cast("long") + F.lit(_LOG_OFFSET * per_octave + 1)
    top = F.lit((2 * _LOG_OFFSET + 2) * per_octave)
    return (
        F.when(F.isnan(c), top)
        .when(c > 0, mag)
        .when(c < 0, -mag)
        .otherwise(F.lit(0).cast("long"))
    )


def exact_quantiles(
    df: DataFrame,
    by: list[str],
    value_col: str,
    probs: list[float],
    q_col: str = "q",
    out_col: str = "value",
    weight: str | None = None,
) -> DataFrame:
    """One row per group and probability: (by..., q_col, out_col). Groups without a non-null
    value give no rows. With ``weight``, each input row stands for that many values (an
    already counted table). The distinct-value counts are written once, since the running
    sums and the group sizes both read them."""
    v = F.col(value_col)
    count = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    counts = materialize(df.filter(v.isNotNull()).groupBy(*by, value_col).agg(count.alias("__c")), "value_counts")
    ranked = running_totals(counts, by, value_col, {"__cum": "__c"}, bucket=log_band(value_col))
    sizes = counts.groupBy(*by).agg(F.sum("__c").alias("__n"))
    targets = sizes.select(
        *by,
        F.array(
            *[
                F.struct(
                    F.lit(float(q)).alias("q"),
                    (F.lit(float(q)) * (F.col("__n") - 1)).alias("pos"),
                )
                for q in probs
            ]
        ).alias("__t"),
    )
    if by:
        hits = ranked.join(targets, on=by, how="inner")
    else:
        hits = ranked.withColumn("__t", targets.select("__t").scalar())
    first = F.col("__cum") - F.col("__c")
    last = F.col("__cum")

    def covers(idx: Column) -> Column:
        return (idx >= first) & (idx < last)

    hits = hits.select(
        *by,
        value_col,
        F.explode(
            F.filter("__t", lambda t: covers(F.floor(t["pos"])) | covers(F.ceil(t["pos"])))
        ).alias("__hit"),
        first.alias("__first"),
        last.alias("__last"),
    )
    lo_idx = F.floor(F.col("__hit.pos"))
    hi_idx = F.ceil(F.col("__hit.pos"))
    per_q = hits.groupBy(*by, F.col("__hit.q").alias(q_col)).agg(
        F.max(F.when((lo_idx >= F.col("__first")) & (lo_idx < F.col("__last")), v)).alias("__lo"),
        F.max(F.when((hi_idx >= F.col("__first")) & (hi_idx < F.col("__last")), v)).alias("__hi"),
        F.first("__hit.pos").alias("__pos"),
    )
    frac = F.col("__pos") - F.floor(F.col("__pos"))
    return per_q.select(
        *by,
        q_col,
        F.when(F.col("__hi") == F.col("__lo"), F.col("__lo"))
        .otherwise(F.col("__lo") + frac * (F.col("__hi") - F.col("__lo")))
        .cast("double")
        .alias(out_col),
    )


def exact_quantile_value(df: DataFrame, value_col: str, q: float) -> Column:
    """The exact q-quantile of a whole column as a lazy scalar subquery (null for no values)."""
    return exact_quantiles(df, [], value_col, [q]).select("value").scalar()


def approx_quantiles(
    df: DataFrame,
    by: list[str],
    value_col: str,
    probs: list[float],
    accuracy: int = 10000,
    q_col: str = "q",
    out_col: str = "value",
) -> DataFrame:
    """Approximate quantiles from Spark's mergeable quantile sketch: the returned value is an
    input value whose rank is within n / accuracy of the target. Memory per group is bounded
    by the sketch, whatever the group size."""
    sketch = df.filter(F.col(value_col).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(F.col(value_col), [float(q) for q in probs], accuracy).alias("__v")
    )
    return sketch.select(
        *by,
        F.posexplode(F.col("__v")).alias("__i", out_col),
    ).select(
        *by,
        F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("__i") + 1).alias(q_col),
        F.col(out_col).cast("double").alias(out_col),
    )
