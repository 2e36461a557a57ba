"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("periodos", "contenedor", "persona", "horario", "asistencia", "retardo", "falta", "predicciones")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows are equal (floats to 9 decimals), else a report."""
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    if [c.lower() for c in names] != [c.lower() for c in cols]:
        idx = [names.index(c) for c in cols]
        want_rows = [tuple(r[i] for i in idx) for r in want_rows]
    want = rows_of(want_rows)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (f"{sum(got.values())} rows vs {sum(want.values())}; extra {list(extra)[:limit]}; "
            f"missing {list(missing)[:limit]}")
