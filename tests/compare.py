"""Row comparison between a Spark result and reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "flight_records",
    "weather_daily",
    "climate_normals",
    "forecast_periods",
    "delay_requests",
    "scoring_rows",
    "verdict_log",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item(), places)
    return v


def spark_rows(df, places: int = 6) -> list[tuple]:
    return [tuple(norm(v, places) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 6) -> list[tuple]:
    return [tuple(norm(v, places) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert g == w, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
