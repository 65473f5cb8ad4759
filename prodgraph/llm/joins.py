"""Joins on keys that very many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodgraph.session import staged

COMMON = 1_000  # rows with the same key that are joined apart from the others


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``table``, whose ``key`` is unique.

    Keys that more than ``COMMON`` rows share are joined apart: few keys can be so
    common, so Spark can broadcast their part of ``table`` and the rows stay where
    they are.
    """
    common = rows.groupBy(key).count().where(F.col("count") > COMMON).select(key)
    common = staged(table.join(common, key, "left_semi").withColumn("_common", F.lit(True)), "common-keys")
    joined = rows.join(common, key, "left")
    rest = joined.where("_common IS NULL").select(rows.columns).join(table, key, "left")
    return joined.where("_common").drop("_common").unionByName(rest)
