"""Row-set comparison of a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = [
    "circuits", "status_codes", "drivers", "constructors", "races", "results", "qualifying",
    "pit_stops", "lap_times", "driver_standings", "constructor_standings",
]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        if math.isnan(float(a)) and math.isnan(float(b)):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row) -> tuple:
    return tuple((v is None, str(_norm(v)) if not isinstance(_norm(v), float) else f"{_norm(v):.6f}") for v in row)


def assert_same_rows(spark_df, sql: str, source_dir: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    assert spark_df.columns == cols, f"columns differ:\n spark={spark_df.columns}\n sql  ={cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row counts differ: spark={len(got)} sql={len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        bad = [c for c, x, y in zip(cols, g, e) if not _same(x, y)]
        assert not bad, f"row {i} differs in {bad}:\n spark={g}\n sql  ={e}"
