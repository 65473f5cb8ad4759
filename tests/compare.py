"""Helpers that compare a Spark result with a DuckDB query over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import string

import duckdb

TABLES = (
    "sku_attribute sku_entity concept_info concept_parent concept_weight concept_score "
    "sku_concept sku_pos_tag sku_segment sku_word feed_lines events embeddings"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{root}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _text(v) -> str:
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return str(v)


def render(sql: str, **params) -> str:
    return string.Template(sql).safe_substitute({k: _text(v) for k, v in params.items()})


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.7g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(root: str, sql: str, **params) -> list[tuple]:
    con = duck(root)
    return normalize(con.execute(render(sql, **params)).fetchall())


def assert_same(df, root: str, sql: str, **params) -> None:
    got = spark_rows(df)
    want = duck_rows(root, sql, **params)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
