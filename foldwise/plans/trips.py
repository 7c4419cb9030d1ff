"""The taxi tip study, from the raw monthly trip layouts to the modelling table.

Layers: conformed trips -> clean, stratified trips -> systematic stratified sample ->
supervised set (features, capped tip, label, card trips only) -> folded set. Every job takes
the folder holding ``trip_records`` and ``trip_records_v1`` (one Parquet table per physical
layout of the feed).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import folds as fo
from foldwise.operators import prepare as pr
from foldwise.operators import sampling as sa
from foldwise.operators.quantiles import approx_quantiles, exact_quantiles
from foldwise.operators.ranking import BUCKET_COL, COUNT_COL, bucket_counts, time_bucket, two_pass_rank
from foldwise.storage import materialize, publish
from foldwise.sources import trips as src

log = logging.getLogger("foldwise")

STRATA = ["stratum"]
SAMPLE_ORDER = [pr.PICKUP, "trip_id"]
SAMPLE_SIZE = 80000
SAMPLE_FLOOR = 200
TIP_CAP_QUANTILE = 0.99
HIGH_TIP_RATIO = 0.20
FOLDS = 5
FOLD_SEED = 42
CLEAN_COLUMNS = src.TRIP_COLUMNS + pr.STRATUM_COLUMNS
SUPERVISED_COLUMNS = CLEAN_COLUMNS + pr.TIME_FEATURES + ["label"]


# ---------------------------------------------------------------- layers


def conformed_trips(spark: SparkSession, data_dir: str, source_column: str | None = None) -> DataFrame:
    """Both layouts read with their own schemas, conformed and unioned; repeats kept."""
    return src.ingest_trips(spark, src.layout_paths(data_dir), source_column=source_column)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips passing the eight quality rules, with the four stratum columns."""
    return pr.stratify(pr.quality_filter(conformed_trips(spark, data_dir)))


# Most rows one rank window task may sort; hotter pickup buckets are split finer.
MAX_ROWS_PER_BUCKET = 2_000_000


PICKUP_BUCKET = "__pickup_bucket"

# Largest sample whose keys (8-byte trip ids) are broadcast to fetch the drawn rows.
MAX_BROADCAST_PICKS = 4_000_000


@dataclass(frozen=True)
class PickupCounts:
    """Clean rows per stratum and pickup bucket, the bucket width in seconds and, for seconds
    still too busy at one-second width, trip-id edges that split them further."""

    table: DataFrame
    seconds: int
    edges: DataFrame | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """``df`` with its pickup bucket in PICKUP_BUCKET: the time band, or (second, trip-id
        piece) where a second is split. Either way the bucket never decreases along
        (pickup, trip_id)."""
        band = time_bucket(pr.PICKUP, self.seconds)
        if self.edges is None:
            return df.withColumn(PICKUP_BUCKET, band)
        with_band = df.withColumn("__second", band)
        joined = with_band.join(self.edges, on=STRATA + ["__second"], how="left")
        piece = F.coalesce(F.size(F.filter("__edges", lambda e: e <= F.col("trip_id"))), F.lit(0))
        return joined.withColumn(PICKUP_BUCKET, F.struct(F.col("__second").alias("t"), piece.alias("piece"))).drop(
            "__second", "__edges"
        )


def pickup_counts(clean: DataFrame, max_rows_per_bucket: int = MAX_ROWS_PER_BUCKET) -> PickupCounts:
    """Clean rows per stratum and pickup bucket, written once: a small table from which the
    stratum sizes, the quotas and the rank offsets of the sample all follow, so the clean
    trips are scanned once for counting and once for drawing.

    Buckets are hours unless the busiest (stratum, hour) holds more than
    ``max_rows_per_bucket`` rows; then the width shrinks in proportion, down to one second.
    A second that is still too busy is cut into pieces at approximate trip-id quantiles, so
    no rank window task sorts more than about the budget, however the pickups bunch."""
    def counted(pc: PickupCounts) -> PickupCounts:
        table = materialize(bucket_counts(pc.attach(clean), STRATA, F.col(PICKUP_BUCKET)), "pickup_counts")
        return PickupCounts(table, pc.seconds, pc.edges)

    hourly = counted(PickupCounts(None, 3600))
    peak = hourly.table.agg(F.max(COUNT_COL)).first()[0] or 0
    if peak <= max_rows_per_bucket:
        return hourly
    seconds = max(1, (3600 * max_rows_per_bucket) // peak)
    log.info("busiest stratum-hour holds %s rows; ranking in %s-second buckets", peak, seconds)
    finer = counted(PickupCounts(None, seconds))
    hot = finer.table.filter(F.col(COUNT_COL) > max_rows_per_bucket)
    if hot.limit(1).count() == 0:
        return finer
    if seconds > 1:
        finer = counted(PickupCounts(None, 1))
        hot = finer.table.filter(F.col(COUNT_COL) > max_rows_per_bucket)
        if hot.limit(1).count() == 0:
            return finer
    pieces = int(min(hot.agg(F.max(F.ceil(F.col(COUNT_COL) / max_rows_per_bucket))).first()[0], 4096))
    hot_rows = clean.withColumn("__second", time_bucket(pr.PICKUP, 1)).join(
        hot.select(*STRATA, F.col(BUCKET_COL).alias("__second")), on=STRATA + ["__second"], how="inner"
    )
    edges = materialize(
        hot_rows.groupBy(*STRATA, "__second").agg(
            F.array_distinct(F.percentile_approx("trip_id", _piece_probs(pieces), 10000)).alias("__edges")
        ),
        "pickup_edges",
    )
    log.info("splitting busy pickup seconds by trip id into %s pieces", pieces)
    return counted(PickupCounts(None, 1, edges))


def _piece_probs(n: int) -> list[float]:
    """Evenly spaced interior probabilities (1/n, ..., (n-1)/n)."""
    return [i / n for i in range(1, n)]


def sizes_from_counts(counts: PickupCounts, count_col: str = "n_pop") -> DataFrame:
    return counts.table.groupBy(*STRATA).agg(F.sum(COUNT_COL).cast("long").alias(count_col))


def sampling_plan(clean: DataFrame, n: int = SAMPLE_SIZE, floor: int = SAMPLE_FLOOR, counts: PickupCounts | None = None) -> DataFrame:
    """(stratum, n_pop, quota, step): one row per stratum."""
    sizes = sizes_from_counts(counts) if counts is not None else sa.stratum_sizes(clean, STRATA)
    return sa.allocate_quotas(sizes, "n_pop", n=n, floor=floor)


def stratified_sample(
    clean: DataFrame, n: int = SAMPLE_SIZE, floor: int = SAMPLE_FLOOR, start_seed: int | None = None, counts: PickupCounts | None = None
) -> DataFrame:
    """Systematic sample in pickup order: exactly the quota per stratum. Every stratum starts
    at phase 0 unless ``start_seed`` is given, which draws a reproducible phase per stratum."""
    counts = counts if counts is not None else pickup_counts(clean)
    plan = sampling_plan(clean, n, floor, counts)
    return draw(clean, plan, counts, start_seed)


def draw(clean: DataFrame, plan: DataFrame, counts: PickupCounts, start_seed: int | None = None) -> DataFrame:
    """Rank a narrow projection (stratum, pickup, trip id) to pick the sample, then fetch the
    picked trips' full rows. The rank pass shuffles four columns instead of whole trips. The
    picked keys number at most the sum of the quotas, read from the plan: below
    MAX_BROADCAST_PICKS they are broadcast and the fetch streams the clean trips without
    shuffling them; above it, whole rows are ranked instead."""
    start = sa.hashed_start(STRATA, start_seed) if start_seed is not None else None
    total_quota = plan.agg(F.sum("quota")).first()[0] or 0
    if total_quota > MAX_BROADCAST_PICKS:
        log.info("sample of %s rows is too large to broadcast its keys; ranking whole rows", total_quota)
        return sa.systematic_sample(
            counts.attach(clean), plan, STRATA, SAMPLE_ORDER, start=start, bucket=F.col(PICKUP_BUCKET), counts=counts.table
        ).drop(PICKUP_BUCKET)
    narrow = counts.attach(clean.select(*STRATA, pr.PICKUP, "trip_id"))
    picked = sa.systematic_sample(narrow, plan, STRATA, SAMPLE_ORDER, start=start, bucket=F.col(PICKUP_BUCKET), counts=counts.table)
    picks = picked.groupBy("trip_id").agg(F.count(F.lit(1)).alias("__times"))
    return sa.fetch_rows(clean, picks, ["trip_id"], "__times")


def supervised_from_sample(sample: DataFrame, cap_quantile: float = TIP_CAP_QUANTILE) -> DataFrame:
    """Derived features, 0 < duration < 180, tip capped at its exact quantile over all kept
    rows, label = tip / fare > 0.20, card trips only. ``sample`` should be materialized:
    the cap is a scalar subquery over it."""
    s = pr.impute_constants(pr.add_time_features(sample))
    s = pr.range_filter(s, "trip_duration_min", 0, 180)
    s = pr.cap_at_quantile(s, "tip_amount", cap_quantile)
    s = s.withColumn("label", pr.ratio_label("tip_amount", "fare_amount", HIGH_TIP_RATIO))
    return pr.supervised_population(s).select(*SUPERVISED_COLUMNS)


def sample_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stratified sample with default parameters, written once."""
    return materialize(stratified_sample(clean_trips(spark, data_dir)))


def supervised_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervised (modelling) table, written once."""
    return materialize(supervised_from_sample(sample_layer(spark, data_dir)))


def folded_layer(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = FOLD_SEED, written: bool = True) -> DataFrame:
    """The supervised set with stratified folds; written once unless the caller reads it a
    single time (``written=False``)."""
    folded = fo.assign_folds(supervised_layer(spark, data_dir), STRATA, "label", k=k, seed=seed)
    return materialize(folded) if written else folded


# ---------------------------------------------------------------- ingestion and cleaning


def ingest_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both trip layouts to the canonical schema, union them and write the table."""
    return publish(conformed_trips(spark, data_dir), "conformed_trips")


def ingest_trip_folder(spark: SparkSession, folders: list[str], output_dir: str | None = None) -> DataFrame:
    """Load the monthly trip files of the first folder that holds any, in whatever layouts they came,
    into one conformed table that names each row's source table and month."""
    return publish(src.read_monthly_files(spark, folders), "monthly_trips", output_dir)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each layout's physical columns map onto the canonical schema."""
    return src.schema_drift_report(spark, src.layout_paths(data_dir))


def repeated_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout: rows, distinct trips, trips delivered more than once and surplus copies."""
    frames = [
        spark.read.parquet(path).select("trip_id").withColumn("source_table", F.lit(name))
        for name, path in src.layout_paths(data_dir).items()
    ]
    ids = src.union_conformed(frames)
    per_trip = ids.groupBy("source_table", "trip_id").agg(F.count(F.lit(1)).alias("__copies"))
    return per_trip.groupBy("source_table").agg(
        F.sum("__copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_trips"),
        F.count_if(F.col("__copies") > 1).cast("long").alias("repeated_trips"),
    ).withColumn("surplus_rows", F.col("rows") - F.col("distinct_trips")).select(
        "source_table", "rows", "distinct_trips", "repeated_trips", "surplus_rows"
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each quality rule, per source layout."""
    tagged = conformed_trips(spark, data_dir, source_column="source_table")
    return pr.rule_failures(tagged, ["source_table"])


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, clean rows and percent discarded, in one scan."""
    return pr.retention_from_flags(conformed_trips(spark, data_dir))


def build_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, add the stratum columns, write the clean trip table and report
    retention. The raw rows are counted without reading any column and the clean rows from
    the written table, so the layouts are read in full only once."""
    clean = publish(clean_trips(spark, data_dir), "clean_trips")
    raw_rows = sum(spark.read.parquet(p).count() for p in src.layout_paths(data_dir).values())
    clean_rows = clean.count()
    discarded = None if raw_rows == 0 else 100.0 * (raw_rows - clean_rows) / raw_rows
    log.info("raw rows %s, clean rows %s, discarded %s%%", raw_rows, clean_rows, discarded)
    return clean


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five conformed trips in pickup order, seven columns. A top-5 per partition is
    merged on the driver, so no full sort runs."""
    cols = [pr.PICKUP, "trip_distance", "PULocationID", "payment_type", "fare_amount", "tip_amount", "total_amount"]
    return conformed_trips(spark, data_dir).orderBy(pr.PICKUP, "trip_id").limit(5).select(*cols)


# ---------------------------------------------------------------- profiles of the clean trips


def stratum_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of each stratum, largest first."""
    sizes = sa.stratum_sizes(clean_trips(spark, data_dir), STRATA)
    return sa.with_shares(sizes, "n_pop", "share").orderBy(F.col("n_pop").desc(), "stratum")


def smallest_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rarest stratum and its size; a tie goes to the first name."""
    sizes = sa.stratum_sizes(clean_trips(spark, data_dir), STRATA, "n")
    return sizes.agg(F.min(F.struct("n", "stratum")).alias("__m")).select(
        F.col("__m.stratum").alias("stratum"), F.col("__m.n").alias("n")
    ).filter(F.col("stratum").isNotNull())


def stratum_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratum mix per pickup month: rows and share of the month's clean rows."""
    clean = clean_trips(spark, data_dir).withColumn("pickup_month", F.month(pr.PICKUP).cast("int"))
    cells = clean.groupBy("pickup_month", "stratum").agg(F.count(F.lit(1)).alias("n"))
    month_total = F.sum("n").over(Window.partitionBy("pickup_month"))
    return cells.withColumn("share", F.col("n") / month_total)


def trip_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles 0.01, 0.25, 0.5, 0.75, 0.99 of fare, distance and tip."""
    columns = ["fare_amount", "trip_distance", "tip_amount"]
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    long = clean_trips(spark, data_dir).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("__cv")
    ).select("__cv.column_name", "__cv.v")
    found = exact_quantiles(long, ["column_name"], "v", probs)
    grid = spark.range(1).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(float(q)).alias("q")) for c in columns for q in probs])).alias("__g")
    ).select("__g.column_name", "__g.q")
    return grid.join(found, on=["column_name", "q"], how="left").select("column_name", "q", "value")


def approx_tip_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 99th percentile of tip (rank error at most 0.001 n), for a cap on very
    large data."""
    found = approx_quantiles(clean_trips(spark, data_dir), [], "tip_amount", [0.99], accuracy=10000)
    return spark.range(1).select(found.select("value").scalar().alias("value"))


def pickup_rank_in_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every clean trip within its stratum by pickup time, then trip id."""
    clean = clean_trips(spark, data_dir).select("stratum", pr.PICKUP, "trip_id")
    counts = pickup_counts(clean)
    ranked = two_pass_rank(counts.attach(clean), STRATA, SAMPLE_ORDER, F.col(PICKUP_BUCKET), rank_col="rank", counts=counts.table)
    return ranked.select("stratum", "rank", "trip_id")


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, calendar features and imputed fields of every clean trip."""
    feats = pr.impute_constants(pr.add_time_features(clean_trips(spark, data_dir)))
    return feats.select(
        "trip_id", "trip_duration_min", "pickup_hour", "pickup_dow", "pickup_month",
        "passenger_count", "congestion_surcharge", "airport_fee",
    )


# ---------------------------------------------------------------- sampling


def cochran_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cochran's minimum sample (95%, +-1%, p = 0.5) for all clean trips and per stratum."""
    sizes = materialize(sa.stratum_sizes(clean_trips(spark, data_dir), STRATA), "stratum_sizes")
    total = sizes.agg(F.lit("all").alias("stratum"), F.coalesce(F.sum("n_pop"), F.lit(0)).cast("long").alias("n_pop"))
    both = total.unionByName(sizes)
    return both.select("stratum", "n_pop", sa.cochran_sample_size("n_pop").alias("n_min"))


def allocate_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportional quota with a floor, and the systematic step, per stratum."""
    return sampling_plan(clean_trips(spark, data_dir)).select("stratum", "n_pop", "quota", "step")


def draw_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and draw the systematic stratified sample, check it against the population
    shares and write it."""
    clean = clean_trips(spark, data_dir)
    counts = pickup_counts(clean)
    plan = sampling_plan(clean, counts=counts)
    log.info("sampling plan: %s", [tuple(r) for r in plan.orderBy("stratum").collect()])
    sample = publish(draw(clean, plan, counts), "stratified_sample")
    worst = sa.representativeness(
        sizes_from_counts(counts), sa.stratum_sizes(sample, STRATA, "n_sample"), STRATA
    ).agg(F.max("abs_err")).first()[0]
    log.info("largest share difference between sample and population: %s", worst)
    return sample


def sample_representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stratum's share of the sample against its share of the clean population."""
    clean = clean_trips(spark, data_dir)
    counts = pickup_counts(clean)
    sample = stratified_sample(clean, counts=counts)
    return sa.representativeness(
        sizes_from_counts(counts), sa.stratum_sizes(sample, STRATA, "n_sample"), STRATA
    ).select("stratum", "n_pop", "n_sample", "share_pop", "share_sample", "abs_err", "max_abs_err")


def sample_mirrors_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """From both raw layouts to the table showing whether the sample mirrors the population."""
    return sample_representativeness(spark, data_dir)


# Trip features whose means the sample should reproduce within each stratum.
BALANCE_FEATURES = ["fare_amount", "trip_distance", "tip_amount", "tolls_amount", "passenger_count"]


def sample_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum and feature: mean over the clean population and over the stratified
    sample, their difference and the difference relative to the population mean. Rows are
    flagged as drawn rather than filtered, so both means come from the one ranking pass."""
    clean = clean_trips(spark, data_dir)
    counts = pickup_counts(clean)
    plan = sampling_plan(clean, counts=counts)
    flagged = sa.systematic_sample(
        counts.attach(clean.select("trip_id", "stratum", pr.PICKUP, *BALANCE_FEATURES)), plan, STRATA, SAMPLE_ORDER,
        bucket=F.col(PICKUP_BUCKET), counts=counts.table, flag_col="__drawn",
    )
    long = flagged.select(
        "stratum", "__drawn",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in BALANCE_FEATURES])).alias("__f"),
    ).select("stratum", "__drawn", "__f.feature", "__f.v")
    drawn_v = F.when(F.col("__drawn"), F.col("v"))
    means = long.groupBy("stratum", "feature").agg(F.avg("v").alias("pop_mean"), F.avg(drawn_v).alias("sample_mean"))
    diff = F.col("sample_mean") - F.col("pop_mean")
    return means.select(
        "stratum", "feature", "pop_mean", "sample_mean", diff.alias("diff"),
        F.when(F.col("pop_mean") != 0, diff / F.abs(F.col("pop_mean"))).alias("rel_diff"),
    )


def representativeness_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and sample shares per stratum, one row per stratum and source."""
    wide = sample_representativeness(spark, data_dir).select(
        "stratum", F.col("share_pop").alias("population"), F.col("share_sample").alias("sample")
    )
    return wide.unpivot(["stratum"], ["population", "sample"], "source", "share")


def bernoulli_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli subsample of the clean trips."""
    return sa.bernoulli_sample(clean_trips(spark, data_dir), fraction, seed, ["trip_id"])


# ---------------------------------------------------------------- supervised set and folds


def build_supervised_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: write it and report its rows and prevalence."""
    supervised = publish(supervised_from_sample(sample_layer(spark, data_dir)), "supervised_trips")
    stats = supervised.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("prevalence")).first()
    log.info("supervised rows %s, prevalence of label 1 %s", stats["n"], stats["prevalence"])
    return supervised


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label and the prevalence of label 1."""
    supervised = supervised_layer(spark, data_dir)
    prevalence = supervised.agg(F.avg(F.col("label").cast("double"))).scalar()
    return supervised.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("prevalence", prevalence)


def label_rate_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-tip rate per card stratum over every clean trip, not the sample."""
    population = supervised_from_sample(clean_trips(spark, data_dir))
    return population.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives")
    ).withColumn("prevalence", F.col("positives") / F.col("n"))


def k_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """3, 5 or 10 folds: fits, training share and rows of the rarest stratum per fold."""
    sizes = sa.stratum_sizes(supervised_layer(spark, data_dir), STRATA)
    return fo.k_tradeoff(sizes, [3, 5, 10])


def assign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every supervised row a reproducible stratified fold, audit the folds and write
    the folded table."""
    supervised = supervised_layer(spark, data_dir)
    folded = fo.assign_folds(supervised, STRATA, "label", k=FOLDS, seed=FOLD_SEED)
    written = publish(folded, "folded_trips")
    audit = fo.audit_folds(supervised, written, FOLDS).first()
    if not audit["sums_match"]:
        raise AssertionError(f"fold sizes sum to {audit['n_folded']}, not {audit['n_source']}")
    if not audit["ids_complete"]:
        raise AssertionError(f"fold ids are not exactly 0..{FOLDS - 1}: {audit.asDict()}")
    return written


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fold of the folded supervised table."""
    return fo.fold_sizes(folded_layer(spark, data_dir))


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate (4 places) and rows per fold, to show the label is balanced."""
    return fo.fold_class_balance(folded_layer(spark, data_dir))


def fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fold and label."""
    return fo.fold_class_counts(folded_layer(spark, data_dir))


def fold_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratum x fold percentages, each fold column summing to 100."""
    return fo.fold_composition(folded_layer(spark, data_dir), "stratum", FOLDS)


# Numeric model inputs compared across folds.
FOLD_BALANCE_FEATURES = [
    "trip_distance", "trip_duration_min", "fare_amount", "tolls_amount", "congestion_surcharge",
    "airport_fee", "passenger_count", "pickup_hour", "pickup_dow", "pickup_month",
]


def fold_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and numeric model feature: rows with a value, the fold's mean, the mean over
    all folds and the fold's deviation relative to it. Folds are stratified by stratum and
    label; this shows whether they also agree on the features the model sees."""
    folded = folded_layer(spark, data_dir)
    long = folded.select(
        "fold",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in FOLD_BALANCE_FEATURES])).alias("__f"),
    ).select("fold", "__f.feature", "__f.v")
    per_fold = long.groupBy("fold", "feature").agg(F.count("v").alias("n"), F.avg("v").alias("fold_mean"))
    overall = long.groupBy("feature").agg(F.avg("v").alias("overall_mean"))
    dev = F.col("fold_mean") - F.col("overall_mean")
    return per_fold.join(overall, on="feature").select(
        "fold", "feature", "n", "fold_mean", "overall_mean",
        F.when(F.col("overall_mean") != 0, dev / F.abs(F.col("overall_mean"))).alias("rel_dev"),
    )


def audit_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row checking the folds are exhaustive and their ids are exactly 0..k-1."""
    supervised = supervised_layer(spark, data_dir)
    folded = materialize(fo.assign_folds(supervised, STRATA, "label", k=FOLDS, seed=FOLD_SEED))
    return fo.audit_folds(supervised, folded, FOLDS)
