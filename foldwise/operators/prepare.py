"""Trip preparation: quality rules, stratum columns, derived features, tip cap and label."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.zones import AIRPORT_ZONE_IDS, MANHATTAN_ZONE_IDS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

STRATUM_PARTS = ["day_type", "origin_zone", "pay_class"]
STRATUM_COLUMNS = STRATUM_PARTS + ["stratum"]
TIME_FEATURES = ["trip_duration_min", "pickup_hour", "pickup_dow", "pickup_month"]


def year_range(col: str, year: int) -> Column:
    """``year(col) == year`` written as a range, so Parquet row groups can be skipped. The
    bounds are wall-clock literals (a string cast to TIMESTAMP_NTZ), independent of the
    session time zone."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    c = F.col(col)
    return (c >= lo) & (c < hi)


def trip_quality_rules(year: int = 2024) -> dict[str, Column]:
    """The eight quality rules of the trip study, by name. A row passes a rule only when the
    predicate is true: a null in a tested column fails, except a null rate code."""
    return {
        "fare_positive": F.col("fare_amount") > 0,
        "distance_positive": F.col("trip_distance") > 0,
        "distance_below_200": F.col("trip_distance") < 200,
        "pickup_before_dropoff": F.col(PICKUP) < F.col(DROPOFF),
        "ratecode_not_99": F.col("RatecodeID").isNull() | (F.col("RatecodeID") != 99),
        "pickup_zone_present": F.col("PULocationID").isNotNull(),
        "payment_type_present": F.col("payment_type").isNotNull(),
        f"pickup_year_{year}": year_range(PICKUP, year),
    }


def passes_all(rules: dict[str, Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a & b, rules.values()), F.lit(False))


def quality_filter(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Keep rows that pass every rule. A plain conjunction (a filter drops rows whose
    predicate is null), so Catalyst splits it and pushes the comparisons into the Parquet
    scan, where row groups whose statistics fail a rule are skipped."""
    rules = rules if rules is not None else trip_quality_rules()
    return df.filter(reduce(lambda a, b: a & b, rules.values()))


def rule_failures(df: DataFrame, by: list[str], rules: dict[str, Column] | None = None) -> DataFrame:
    """Rows failing each rule, per group: one pass with a conditional count per rule, then
    unpivoted to (by..., rule, failed, rows)."""
    rules = rules if rules is not None else trip_quality_rules()
    aggs = [F.count_if(~F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.unpivot(by + ["rows"], list(rules), "rule", "failed").select(*by, "rule", "failed", "rows")


def retention(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: raw rows, clean rows and the percent discarded (null with no raw rows)."""
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    clean_rows = clean.agg(F.count(F.lit(1))).scalar()
    return (
        raw.sparkSession.range(1)
        .select(raw_rows.alias("raw_rows"), clean_rows.alias("clean_rows"))
        .withColumn(
            "discarded_pct",
            F.when(F.col("raw_rows") == 0, F.lit(None).cast("double")).otherwise(
                100.0 * (F.col("raw_rows") - F.col("clean_rows")) / F.col("raw_rows")
            ),
        )
    )


def retention_from_flags(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Raw rows, clean rows and percent discarded in a single scan of the conformed trips."""
    rules = rules if rules is not None else trip_quality_rules()
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(passes_all(rules)).alias("clean_rows")
    ).withColumn(
        "discarded_pct",
        F.when(F.col("raw_rows") == 0, F.lit(None).cast("double")).otherwise(
            100.0 * (F.col("raw_rows") - F.col("clean_rows")) / F.col("raw_rows")
        ),
    )


def day_type(ts: str = PICKUP) -> Column:
    """'weekend' on Saturday and Sunday, else 'weekday'."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def bucket_by_membership(col: str, groups: list[tuple[str, list]], default: str) -> Column:
    """The name of the first id group holding the value, else ``default``."""
    expr = None
    for name, ids in groups:
        cond = F.col(col).isin(ids)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def origin_zone(col: str = "PULocationID") -> Column:
    return bucket_by_membership(col, [("airport", AIRPORT_ZONE_IDS), ("manhattan", MANHATTAN_ZONE_IDS)], "other")


def payment_class(col: str = "payment_type") -> Column:
    """'card' for payment type 1, else 'noncard'."""
    return F.when(F.col(col) == 1, F.lit("card")).otherwise(F.lit("noncard"))


def stratum_key(cols: list[str] = STRATUM_PARTS, sep: str = "|") -> Column:
    """Parts joined by ``sep``; a null part is written as an empty string, never skipped."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def stratify(df: DataFrame) -> DataFrame:
    """Add day_type, origin_zone, pay_class and stratum."""
    return (
        df.withColumn("day_type", day_type())
        .withColumn("origin_zone", origin_zone())
        .withColumn("pay_class", payment_class())
        .withColumn("stratum", stratum_key())
    )


def duration_minutes(start: str = PICKUP, end: str = DROPOFF) -> Column:
    """Whole seconds from start to end on the wall clock, divided by 60."""
    return ((F.unix_timestamp(end) - F.unix_timestamp(start)) / 60.0).cast("double")


def add_time_features(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Duration in minutes, pickup hour 0-23, weekday 1-7 (Sunday = 1) and month 1-12."""
    return (
        df.withColumn("trip_duration_min", duration_minutes())
        .withColumn("pickup_hour", F.hour(ts).cast("int"))
        .withColumn("pickup_dow", F.dayofweek(ts).cast("int"))
        .withColumn("pickup_month", F.month(ts).cast("int"))
    )


# Constants that replace a missing value before modelling.
TRIP_IMPUTATIONS = {"passenger_count": 1.0, "congestion_surcharge": 0.0, "airport_fee": 0.0}


def impute_constants(df: DataFrame, values: dict[str, float] = TRIP_IMPUTATIONS) -> DataFrame:
    """Replace null or NaN with a constant, column by column."""
    for name, value in values.items():
        c = F.col(name)
        df = df.withColumn(name, F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c))
    return df


def range_filter(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep lo < col < hi, both bounds strict."""
    return df.filter((F.col(col) > lo) & (F.col(col) < hi))


def cap_at(df: DataFrame, col: str, cap: Column) -> DataFrame:
    """Values above ``cap`` become ``cap``; nulls stay null."""
    c = F.col(col)
    return df.withColumn(col, F.when(c > cap, cap).otherwise(c))


def cap_at_quantile(df: DataFrame, col: str, q: float = 0.99, accuracy: int | None = None) -> DataFrame:
    """Cap ``col`` at its q-quantile over all rows: exact (linear interpolation) by default,
    from Spark's quantile sketch when ``accuracy`` is given. Nulls stay null."""
    from foldwise.operators.quantiles import approx_quantiles, exact_quantile_value

    if accuracy is None:
        cap = exact_quantile_value(df, col, q)
    else:
        cap = approx_quantiles(df, [], col, [q], accuracy=accuracy).select("value").scalar()
    return cap_at(df, col, cap)


def supervised_population(df: DataFrame, col: str = "pay_class", value: str = "card") -> DataFrame:
    """Card trips: the only ones whose tip is recorded."""
    return df.filter(F.col(col) == value)


def decode_values(df: DataFrame, col: str, mapping: dict, out: str | None = None) -> DataFrame:
    """Replace codes by display names (unknown codes become null)."""
    expr = None
    for code, name in mapping.items():
        cond = F.col(col) == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out or col, expr if expr is not None else F.lit(None).cast("string"))


def ratio_label(num: str, den: str, threshold: float = 0.20) -> Column:
    """1 if num / den is strictly above the threshold (double division), else 0; a null
    ratio gives 0."""
    ratio = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    return F.when(ratio > threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


# Columns that leak the label and must never be model inputs.
LEAKY_COLUMNS = ("payment_type", "tip_amount", "total_amount")


def check_no_leak(features: list[str], leaky: tuple[str, ...] = LEAKY_COLUMNS) -> None:
    bad = [f for f in features if f in leaky]
    if bad:
        raise ValueError(f"leaky columns may not be model features: {bad}")


def select_features(df: DataFrame, features: list[str], keep: list[str] = [], leaky: tuple[str, ...] = LEAKY_COLUMNS) -> DataFrame:
    """Project the model inputs (plus ``keep`` columns such as keys and the label), refusing
    any column that leaks the label."""
    check_no_leak(features, leaky)
    return df.select(*keep, *features)
