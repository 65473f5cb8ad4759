"""Keyed upserts into a current-state table without rewriting it.

Each applied date adds (or, on a rerun, replaces) one ``updated_dt`` partition
holding that date's winning row per key; rows already in the table are never
rewritten.  The current state of a key is its row in the newest partition that
holds it, so keys absent from later dates keep their last row.  Resolving the
current state is a partially aggregated ``max`` per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodgraph.sinks.tables import replace_snapshot


def upsert_by_key(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    key: str,
    version_date: str,
    prefer: Sequence[str],
    version_column: str = "updated_dt",
) -> int:
    """Merge ``df`` (one date's rows) into ``table`` keyed by ``key``.

    Where a key has several rows, the greatest by ``prefer`` (then the remaining
    columns) wins.  Reapplying a date rewrites only that date's partition, so it
    is idempotent.  Returns the number of keys written.
    """
    rest = [c for c in df.columns if c != key and c not in prefer]
    winners = (
        df.groupBy(key)
        .agg(F.max(F.struct(*prefer, *rest)).alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in df.columns if c != key])
        .select(*df.columns)
    )
    return replace_snapshot(spark, winners, table, version_date, (), (key,), date_column=version_column)["rows"]


def current_rows(spark: SparkSession, table: str, key: str, version_column: str = "updated_dt") -> DataFrame:
    """One row per key: its row from the newest version that wrote it, with that version date."""
    t = spark.table(table)
    data = [c for c in t.columns if c not in (key, version_column)]
    latest = t.groupBy(key).agg(F.max(F.struct(version_column, *data)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in data], F.col(f"_r.{version_column}").alias(version_column))
