"""Comparison helpers: run DuckDB SQL over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def _connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    return _connect(data_dir).execute(sql).df()


# Spark type names and the DuckDB types that hold the same values.
_TYPES = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "timestamp": "TIMESTAMP",
    "date": "DATE", "boolean": "BOOLEAN",
}


def duck_types(sql: str, data_dir: str) -> list[str]:
    return [r[1] for r in _connect(data_dir).execute(f"DESCRIBE {sql}").fetchall()]


def _is_null(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def _norm(v):
    if _is_null(v):
        return ("0",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0",)
        return ("1", float(v))
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return ("1", pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return ("1", int(v))
    if isinstance(v, int):
        return ("1", float(v)) if abs(v) < 2**53 else ("1", v)
    return ("1", str(v))


def _coarse(row: tuple) -> str:
    return repr(tuple((x[0], f"{x[1]:.5g}") if len(x) > 1 and isinstance(x[1], float) else x for x in row))


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if len(x) > 1 and len(y) > 1 and isinstance(x[1], float) and isinstance(y[1], float):
            if math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                continue
        return False
    return True


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in pdf[cols].itertuples(index=False, name=None)]
    return sorted(out, key=_coarse)


def assert_same(spark_df, sql: str, data_dir: str, ignore: tuple[str, ...] = (), ordered: bool = False):
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    spark_types = [_TYPES.get(t, t) for _, t in spark_df.dtypes]
    assert spark_types == duck_types(sql, data_dir), (spark_df.dtypes, duck_types(sql, data_dir))
    cols = [c for c in got.columns if c not in ignore]
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got[cols].itertuples(index=False, name=None)]
        w = [tuple(_norm(x) for x in r) for r in want[cols].itertuples(index=False, name=None)]
    else:
        g, w = rows_of(got, cols), rows_of(want, cols)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs duckdb {bad[0][1]}"


def sortable(rows) -> list[tuple]:
    """Rows as tuples that sort even when they hold nulls."""
    return sorted(tuple((v is None, v if v is not None else 0) for v in r) for r in rows)
