"""Compare a Spark result with an independently written DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "users", "deposits", "venues", "offers", "stock", "bookings", "app_events",
    "survey_answers", "offer_vectors", "offer_snapshots", "zones", "noise_ranges",
    "offer_links", "artists", "campaign_log", "query_log", "pages",
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (decimal.Decimal, np.floating, float)):
        return round(float(value), 6)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    return value


def _date_norm(value):
    # DuckDB hands DATE columns to pandas as midnight datetimes.
    if isinstance(value, dt.datetime) and value.time() == dt.time(0) and getattr(value, "_is_date", False):
        return value.date()
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_date_norm(_norm(v)) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_matches(spark_df, folder: str, sql: str, tol: float = 1e-6):
    got = spark_df.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            elif type(x) is dt.date and isinstance(y, dt.datetime):
                assert x == y.date(), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
