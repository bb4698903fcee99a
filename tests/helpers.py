"""Comparison helpers: results as order-insensitive multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat(sep=" ") if isinstance(v, datetime.datetime) else v.isoformat()
    return v


def rows(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    for t in ["wiki_records", "catalog_movies", "movie_ratings", "rating_deliveries"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)
