"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("log_files", "event_lines", "app_stats", "extraction_times", "market_times",
          "station_times", "embeddings", "events", "orders", "nation", "supplier")


def data_dir(scale: str) -> str:
    """The test-data folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _exact_part(row):
    return (repr(tuple(None if isinstance(v, float) else v for v in row)),
            repr(tuple(round(v, 6) if isinstance(v, float) else None for v in row)))


def _rows_close(a, b) -> bool:
    """Same rows up to float rounding: rows are paired by their non-float values."""
    if len(a) != len(b):
        return False
    return all(_close(x, y) for x, y in zip(sorted(a, key=_exact_part), sorted(b, key=_exact_part)))


def diff_rows(spark_df, sql: str, root: str, ordered: bool = False, show: int = 5) -> str | None:
    """None if both sides hold the same rows (as multisets, or in order), else a report.

    Floats compare to a relative 1e-9, since the engines add in different orders.
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a = [tuple(_norm(v) for v in r) for r in s_rows]
    b = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
            return None
        for i, (x, y) in enumerate(zip(a, b)):
            if not _close(x, y):
                return f"row {i} differs:\n spark  {x}\n duckdb {y}"
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb or _rows_close(a, b):
        return None
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return (f"rows differ (spark {len(a)}, duckdb {len(b)})\n only spark: {only_a}\n"
            f" only duckdb: {only_b}")


def same_rows(left, right) -> bool:
    """Whether two DataFrames hold the same multiset of rows (floats to a relative 1e-9)."""
    a = [tuple(_norm(v) for v in r) for r in left.collect()]
    b = [tuple(_norm(v) for v in r) for r in right.collect()]
    return Counter(a) == Counter(b) or _rows_close(a, b)
