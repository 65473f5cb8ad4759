"""Clustered, dated catalog tables.

A snapshot target is a Parquet catalog table partitioned by ``snapshot_date``
(then by its layout columns, such as ``type`` or ``family``) and sorted by its
key inside each file.  Writing one date is an ``INSERT OVERWRITE`` with a static
date, so a rerun replaces exactly that date, stale sub-partitions included, and
leaves every other date alone.  Expiry drops whole date partitions through the
catalog.  Row counts are taken while writing with ``DataFrame.observe``, placed
after the range repartition (which samples its input) so each row counts once.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(
    spark: SparkSession, table: str, schema: StructType, partition_by: Sequence[str]
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` for a Parquet table partitioned by the given columns (last).

    Overwriting is static whatever the session says, so replacing a date also drops
    the sub-partitions that its new rows lack.
    """
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data + parts)
    spec = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet OPTIONS ('partitionOverwriteMode' = 'static'){spec}")


def cluster(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Range-partition by partition columns and key, then sort each task's rows.

    The sort key is part of the range so a few partition values (vertex types,
    edge families) still spread over many tasks, and each written file holds a
    contiguous key range that readers can skip by its min/max statistics.
    """
    keys = [*partition_by, *sort_by]
    if not keys:
        return df
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _counted(df: DataFrame, extra: Mapping[str, Column] | None = None) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    for name, expr in (extra or {}).items():
        metrics.append(F.count(F.when(expr, 1)).alias(name))
    return df.observe(obs, *metrics), obs


def write_clustered(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_by: Mapping[str, Column] | Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> int:
    """Append ``df`` to ``table`` partitioned by columns or expressions and sorted by key.

    ``partition_by`` is a list of column names or a mapping of new column names
    to expressions (such as an edge's endpoint family).  The table is created if
    missing.  Returns the number of rows written.
    """
    if isinstance(partition_by, Mapping):
        for name, expr in partition_by.items():
            df = df.withColumn(name, expr)
        parts = list(partition_by.keys())
    else:
        parts = list(partition_by)
    create_table(spark, table, df.schema, parts)
    order = [f.name for f in spark.table(table).schema.fields]
    laid, obs = _counted(cluster(df.select(*order), parts, sort_by))
    laid.write.insertInto(table)
    return int(obs.get["rows"])


def replace_snapshot(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    snapshot_date: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    date_column: str = "snapshot_date",
    date_is_text: bool = False,
    count_when: Mapping[str, Column] | None = None,
) -> dict[str, int]:
    """Rewrite one date of a dated target; other dates are untouched, reruns are idempotent.

    ``df`` holds the data columns (without ``date_column``).  The target is
    partitioned by ``date_column`` (a date, or text when ``date_is_text``) and
    then ``partition_by``; it is created if missing.  Returns ``{"rows": n,
    **counts}`` measured while writing.
    """
    data = df.drop(date_column) if date_column in df.columns else df
    date_field = StructField(date_column, StringType() if date_is_text else DateType(), False)
    create_table(spark, table, StructType([*data.schema.fields, date_field]), [date_column, *partition_by])
    target_cols = [f.name for f in spark.table(table).schema.fields if f.name != date_column]
    laid, obs = _counted(cluster(data.select(*target_cols), partition_by, sort_by), count_when)
    view = f"_stage_{uuid.uuid4().hex}"
    laid.createOrReplaceTempView(view)
    value = snapshot_date.replace("'", "''")
    literal = f"'{value}'" if date_is_text else f"DATE'{value}'"
    dynamic = [_quote(c) for c in target_cols if c in partition_by]
    spec = ", ".join([f"{_quote(date_column)} = {literal}", *dynamic])
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) "
            f"SELECT {', '.join(_quote(c) for c in target_cols)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
    return {k: int(v) for k, v in obs.get.items()}


def partition_specs(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The table's partitions as ``{column: value}`` specs (values unescaped)."""
    specs = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {}
        for part in row[0].split("/"):
            k, v = part.split("=", 1)
            spec[unquote(k)] = unquote(v)
        specs.append(spec)
    return specs


def expire_snapshots(
    spark: SparkSession,
    table: str,
    as_of: str | _dt.date,
    days: int,
    date_column: str = "snapshot_date",
) -> DataFrame:
    """Drop every date partition at or before ``as_of - days`` and return what remains.

    Partitions are dropped through the catalog with full specs, so multi-level
    tables (date then family) lose all sub-partitions of an expired date.
    """
    cutoff = (_dt.date.fromisoformat(str(as_of)) - _dt.timedelta(days=days)).isoformat()
    for spec in partition_specs(spark, table):
        if spec[date_column] <= cutoff:
            clause = ", ".join(f"{_quote(k)} = '{v.replace(chr(39), chr(39) * 2)}'" for k, v in spec.items())
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({clause})")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def snapshot_counts(spark: SparkSession, tables: Mapping[str, str], date_column: str = "snapshot_date") -> DataFrame:
    """Rows per target table and remaining snapshot date."""
    out = None
    for name, table in tables.items():
        part = (
            spark.table(table)
            .groupBy(date_column)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), F.col(date_column).alias("snapshot_date"), "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out
