"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ("products", "sale_txns", "grocery_feed", "forecast_feed", "supplier_terms", "sale_locations", "location_stock")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for name, kind in df.dtypes:
        if kind in ("timestamp", "timestamp_ntz"):
            cols.append(F.date_format(F.col(name), "yyyy-MM-dd HH:mm:ss").alias(name))
        else:
            cols.append(F.col(name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, want, float_cols=()):
    """Equal as multisets: rows sorted on rounded values, then compared cell by cell."""
    gcols, grows = got
    wcols, wrows = want
    assert [c.lower() for c in gcols] == [c.lower() for c in wcols], (gcols, wcols)
    assert len(grows) == len(wrows), (len(grows), len(wrows))
    gs = sorted(grows, key=_key)
    ws = sorted(wrows, key=_key)
    bad = [(g, w) for g, w in zip(gs, ws) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
