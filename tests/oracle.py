"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same Parquet tables.

Rows are matched as multisets: non-float fields must be equal, floats equal within a relative
and absolute tolerance (summation order differs between engines)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trip_records", "trip_records_v1", "model_runs", "oof_predictions", "cv_fold_metrics", "fold_importances", "scored_rows"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or isinstance(v, (bool, str, int, float, dt.datetime, dt.date)):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return str(v)


def _key(row):
    return tuple("<f>" if isinstance(v, float) else (v if v is not None else "<null>") for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sortable(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) else (2, str(v)) for v in row)


def compare(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> tuple[list, list]:
    """Rows of ``left`` with no partner in ``right`` and the reverse."""
    left = [tuple(_norm(v) for v in r) for r in left]
    right = [tuple(_norm(v) for v in r) for r in right]
    groups: dict = {}
    for r in right:
        groups.setdefault(_key(r), []).append(r)
    only_left = []
    for r in sorted(left, key=_sortable):
        cands = groups.get(_key(r), [])
        hit = next((i for i, c in enumerate(cands) if all(_close(a, b, rel, abs_) for a, b in zip(r, c))), None)
        if hit is None:
            only_left.append(r)
        else:
            cands.pop(hit)
    only_right = [r for rs in groups.values() for r in rs]
    return only_left, only_right


def diff(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> tuple[list, list]:
    return compare([tuple(r) for r in spark_df.collect()], con.execute(sql).fetchall(), rel, abs_)


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    only_spark, only_sql = diff(spark_df, con, sql, rel, abs_)
    assert not only_spark and not only_sql, (
        f"{len(only_spark)} rows only in Spark, e.g. {only_spark[:3]}; "
        f"{len(only_sql)} rows only in SQL, e.g. {only_sql[:3]}"
    )
