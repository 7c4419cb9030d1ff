"""Scalar Column expressions: guarded ratios, classifier metric formulas, t critical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den in doubles, 0 when the denominator is 0 or null."""
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den in doubles, null when the denominator is 0 or null."""
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n / d)


def f1_score(precision: str | Column, recall: str | Column) -> Column:
    p, r = col_of(precision), col_of(recall)
    return ratio_or_zero(2.0 * p * r, p + r)


def matthews(tp: str | Column, fp: str | Column, fn: str | Column, tn: str | Column) -> Column:
    """Matthews correlation in double arithmetic (four large counts overflow a long), 0 when undefined."""
    tp_, fp_, fn_, tn_ = (col_of(c).cast("double") for c in (tp, fp, fn, tn))
    den = F.sqrt((tp_ + fp_) * (tp_ + fn_) * (tn_ + fp_) * (tn_ + fn_))
    return ratio_or_zero(tp_ * tn_ - fp_ * fn_, den)


# Two-sided 95% Student t critical values t(0.975, df) for df = 1..30, the standard table.
T_975 = [
    12.706205, 4.302653, 3.182446, 2.776445, 2.570582, 2.446912, 2.364624, 2.306004, 2.262157, 2.228139,
    2.200985, 2.178813, 2.160369, 2.144787, 2.131450, 2.119905, 2.109816, 2.100922, 2.093024, 2.085963,
    2.079614, 2.073873, 2.068658, 2.063899, 2.059539, 2.055529, 2.051831, 2.048407, 2.045230, 2.042272,
]
Z_975 = 1.959963984540054


def t_critical_975(dof: str | Column) -> Column:
    """t(0.975, dof): the table up to 30 degrees of freedom, then the Cornish-Fisher expansion
    around the normal quantile (error below 1e-6 beyond 30). Null for dof < 1."""
    d = col_of(dof).cast("double")
    z = Z_975
    expansion = (
        F.lit(z)
        + F.lit((z**3 + z) / 4.0) / d
        + F.lit((5 * z**5 + 16 * z**3 + 3 * z) / 96.0) / (d * d)
        + F.lit((3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384.0) / (d * d * d)
        + F.lit((79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160.0) / (d * d * d * d)
    )
    table = F.array(*[F.lit(v) for v in T_975])
    idx = col_of(dof).cast("int")
    return (
        F.when(idx.isNull() | (idx < 1), F.lit(None).cast("double"))
        .when(idx <= len(T_975), F.element_at(table, idx))
        .otherwise(expansion)
    )
