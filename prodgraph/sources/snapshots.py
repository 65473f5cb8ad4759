"""Dated snapshot scans.

A source table is a Parquet dataset (``<root>/<name>.parquet``) or a catalog table;
each row carries ``dt`` (``yyyy-MM-dd`` text) naming the snapshot it belongs to.
The date filter is a plain column predicate, so Catalyst pushes it into the scan
(``PushedFilters`` / ``PartitionFilters`` when ``dt`` is a partition column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Read a source table: ``<root>/<name>.parquet`` or, with ``root=None``, the catalog table."""
    if root is None:
        return spark.table(name)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_snapshot(spark: SparkSession, root: str | None, name: str, dt: str) -> DataFrame:
    """Rows of one snapshot date of a source table."""
    return read_table(spark, root, name).where(F.col("dt") == F.lit(dt))
