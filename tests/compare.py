"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from functools import lru_cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from adtrail.schemas import SILVER_COLUMNS
from tests import expected

TABLES = ["impressions", "log_lines", "log_files"]


SILVER_TYPES = {
    "day_number": pa.int32(), "hour_of_day": pa.int32(), "time_period": pa.string(), "click": pa.bool_(), "conversion": pa.bool_(),
    "attribution": pa.bool_(), "cost_per_order_actual": pa.float64(), "cost_per_order_predicted": pa.float64(),
}


@lru_cache(maxsize=4)
def silver_layer(folder: str) -> pa.Table:
    """The silver rows of a folder's impressions, worked out in plain Python."""
    types = {f.name: f.type for f in pq.read_schema(os.path.join(folder, "impressions.parquet"))} | SILVER_TYPES
    schema = pa.schema([(name, types[name]) for name in SILVER_COLUMNS])
    return pa.Table.from_pylist(expected.silver_rows(expected.impressions(folder)), schema)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    if "silver_layer" in sql:
        con.register("silver_layer", silver_layer(folder))
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _sort_key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, sql: str, folder: str, keys: list[str] | None = None) -> int:
    """Assert that ``df`` gives what ``sql`` gives over the tables of ``folder``."""
    return assert_rows(df, *duckdb_rows(sql, folder), keys)


def assert_expected(df, rows: list[dict], key: str) -> int:
    """Assert that ``df`` gives ``rows``, which may hold more columns than it."""
    return assert_rows(df, df.columns, [tuple(row[c] for c in df.columns) for row in rows], [key])


def assert_rows(df, cols: list[str], wanted: list[tuple], keys: list[str] | None = None) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count.

    Rows are matched after sorting on ``keys``, then on all columns;
    doubles compare with a relative tolerance of 1e-9.
    """
    assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(wanted), f"row count {len(got)} != {len(wanted)}"
    # Sort on the key columns, then on the whole row to break ties.
    idx = ([cols.index(k) for k in keys] if keys else []) + list(range(len(cols)))

    def key(r):
        return _sort_key([r[i] for i in idx])

    got.sort(key=key)
    wanted = sorted(wanted, key=key)
    for g, e in zip(got, wanted):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b), f"column {c}: spark {a!r} != duckdb {b!r}\nrow {g}\nvs  {e}"
    return len(got)
