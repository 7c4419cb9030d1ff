"""Trip feed ingestion: read each physical layout with its own schema, conform it to the
canonical trip schema and union the layouts by column name.

The monthly feed drifts: integer codes arrive as INT64 in some months and DOUBLE in others, a
column is renamed by case, another is missing, extra columns appear. Spark cannot merge
INT64 with DOUBLE in one scan, so each layout is scanned on its own and conformed with plain
``select(cast)`` projections, which keep the scans' filter pushdown and column pruning.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

TRIP_KEY = "trip_id"

# The 19 columns of the yellow-cab feed, in feed order, with their canonical types.
FEED_COLUMNS = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

CANONICAL_TRIP_SCHEMA = T.StructType(
    [T.StructField(TRIP_KEY, T.LongType(), True)] + [T.StructField(n, t, True) for n, t in FEED_COLUMNS]
)

TRIP_COLUMNS = [f.name for f in CANONICAL_TRIP_SCHEMA.fields]

# The two physical layouts of the feed and the table names they are stored under.
TRIP_LAYOUTS = ("trip_records", "trip_records_v1")


def match_columns(source: T.StructType, target: T.StructType) -> dict[str, str | None]:
    """Map each target column to the source column of the same name, ignoring case.

    An exact-case match wins; two source columns that differ only by case and match no
    exact name are ambiguous and raise.
    """
    mapping: dict[str, str | None] = {}
    for field in target.fields:
        exact = [s.name for s in source.fields if s.name == field.name]
        if exact:
            mapping[field.name] = exact[0]
            continue
        folded = [s.name for s in source.fields if s.name.lower() == field.name.lower()]
        if len(folded) > 1:
            raise ValueError(f"column {field.name!r} matches several source columns: {folded}")
        mapping[field.name] = folded[0] if folded else None
    return mapping


def conform_schema(df: DataFrame, schema: T.StructType = CANONICAL_TRIP_SCHEMA, safe_cast: bool = False) -> DataFrame:
    """Project ``df`` onto ``schema``: names matched ignoring case, values cast to the declared
    types, absent columns added as typed nulls, extra columns dropped, declared order kept.

    ``safe_cast`` turns a value that cannot be cast into null instead of failing the job.
    """
    mapping = match_columns(df.schema, schema)
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = mapping[field.name]
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source_types[src] == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        elif safe_cast:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_layout(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan one layout (Parquet files or folders whose files share one physical schema)."""
    return spark.read.parquet(*paths)


def list_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> list[str]:
    """Paths of the files in ``folder`` matching ``file_glob``, in name order, listed through
    Spark's file index so that any Hadoop-compatible store works. Only paths are read."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder).select("path")
    return sorted(r["path"] for r in listing.collect())


def scan_drifting_parquet(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", schema: T.StructType = CANONICAL_TRIP_SCHEMA
) -> DataFrame:
    """Monthly files whose physical schema drifts, as one conformed table.

    Files are grouped by their physical schema (read from each footer); each group is scanned
    once with its own schema and conformed, then the groups are unioned by name. One scan per
    distinct layout keeps pushdown and pruning on every file."""
    groups: dict[str, list[str]] = {}
    for path in list_files(spark, folder, file_glob):
        groups.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    if not groups:
        raise ValueError(f"no files match {file_glob!r} in {folder}")
    return union_conformed([conform_schema(spark.read.parquet(*paths), schema) for paths in groups.values()])


#: Where a monthly file's path names its table and month: ``.../yellow_2024-01.parquet`` or, with
#: partition folders, ``.../source_table=yellow/source_month=2024-01/part-0.parquet``.
MONTHLY_FILE = r"([^/=]+)[/_](?:[^/=]+=)?(\d{4}-\d{2})(?:\.parquet)?(?:/[^/]+)?\.parquet$"


def monthly_files(spark: SparkSession, folder: str) -> dict[tuple[str, str], list[str]]:
    """Paths of the monthly files anywhere below ``folder`` by (table, month); none if it does not exist."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        paths = [r["path"] for r in reader.load(folder).select("path").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    found: dict[tuple[str, str], list[str]] = {}
    for path in sorted(paths):
        if named := re.search(MONTHLY_FILE, path):
            found.setdefault((named[1], named[2]), []).append(path)
    return found


def read_monthly_files(spark: SparkSession, folders: list[str], schema: T.StructType = CANONICAL_TRIP_SCHEMA) -> DataFrame:
    """The monthly files of the first folder that holds any, conformed and united, repeats kept.

    ``source_table`` and ``source_month`` say which file a row comes from. Files of one table and
    month share a physical schema, which is read once; all files of equal schema are one scan.
    """
    for folder in folders:
        if files := monthly_files(spark, folder):
            break
    else:
        raise FileNotFoundError(f"no monthly files in any of {folders}")
    scans: dict[str, list[str]] = {}
    for paths in files.values():
        scans.setdefault(spark.read.parquet(paths[0]).schema.json(), []).extend(paths)
    frames = []
    path = F.col("_metadata.file_path")
    for paths in scans.values():
        scan = read_layout(spark, *paths)
        origin = scan.select("*", F.regexp_extract(path, MONTHLY_FILE, 1).alias("__table"), F.regexp_extract(path, MONTHLY_FILE, 2).alias("__month"))
        named = T.StructType([*schema.fields, T.StructField("__table", T.StringType()), T.StructField("__month", T.StringType())])
        frames.append(conform_schema(origin, named).withColumnsRenamed({"__table": "source_table", "__month": "source_month"}))
    return union_conformed(frames)


def layout_paths(data_dir: str, layouts: tuple[str, ...] = TRIP_LAYOUTS) -> dict[str, str]:
    return {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in layouts}


def union_conformed(frames: list[DataFrame]) -> DataFrame:
    """Union conformed frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_trips(
    spark: SparkSession,
    paths: dict[str, str],
    schema: T.StructType = CANONICAL_TRIP_SCHEMA,
    source_column: str | None = None,
) -> DataFrame:
    """Read every layout with its own physical schema, conform each and union them.

    With ``source_column`` set, every row is tagged with the name of its layout.
    """
    frames = []
    for name, path in paths.items():
        conformed = conform_schema(read_layout(spark, path), schema)
        if source_column:
            conformed = conformed.withColumn(source_column, F.lit(name))
        frames.append(conformed)
    return union_conformed(frames)


def schema_drift_rows(source_table: str, source: T.StructType, target: T.StructType = CANONICAL_TRIP_SCHEMA) -> list[tuple]:
    """How one layout's physical columns map onto the canonical schema.

    One row per canonical column, with action keep, cast, rename or missing, plus one row per
    source column that matches no canonical name (action drop). Built from schema metadata only.
    """
    mapping = match_columns(source, target)
    source_types = {f.name: f.dataType for f in source.fields}
    rows = []
    for field in target.fields:
        src = mapping[field.name]
        canonical_type = field.dataType.simpleString()
        if src is None:
            rows.append((source_table, field.name, None, None, canonical_type, "missing"))
            continue
        src_type = source_types[src]
        if src != field.name:
            action = "rename"
        elif src_type == field.dataType:
            action = "keep"
        else:
            action = "cast"
        rows.append((source_table, field.name, src, src_type.simpleString(), canonical_type, action))
    used = {v for v in mapping.values() if v is not None}
    for f in source.fields:
        if f.name not in used:
            rows.append((source_table, None, f.name, f.dataType.simpleString(), None, "drop"))
    return rows


SCHEMA_DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("canonical_name", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("canonical_type", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)


def schema_drift_report(spark: SparkSession, paths: dict[str, str], target: T.StructType = CANONICAL_TRIP_SCHEMA) -> DataFrame:
    rows = []
    for name, path in paths.items():
        rows.extend(schema_drift_rows(name, read_layout(spark, path).schema, target))
    return spark.createDataFrame(rows, SCHEMA_DRIFT_SCHEMA)
