"""The load log: one row per dataset and snapshot date, appended after a load succeeds.

The log is the commit point of a snapshot: a date counts as loaded only once all
of its tables are written, and incremental runs compare the ready date with the
latest logged one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

LOG_SCHEMA = StructType(
    [
        StructField("dataset", StringType(), False),
        StructField("snapshot_date", DateType(), False),
        StructField("loaded_at", TimestampType(), False),
    ]
)


def ensure_log(spark: SparkSession, table: str) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")


def last_loaded(spark: SparkSession, table: str, dataset: str) -> _dt.date | None:
    """The latest logged date of a dataset, or None before its first load."""
    ensure_log(spark, table)
    row = spark.table(table).where(F.col("dataset") == dataset).agg(F.max("snapshot_date")).collect()[0]
    return row[0]


def logged_dates(spark: SparkSession, table: str, dataset: str) -> list[_dt.date]:
    ensure_log(spark, table)
    rows = spark.table(table).where(F.col("dataset") == dataset).select("snapshot_date").distinct().collect()
    return sorted(r[0] for r in rows)


def record_load(spark: SparkSession, table: str, dataset: str, snapshot_date: str) -> None:
    """Append one log entry (a single small row built on the driver)."""
    ensure_log(spark, table)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    row = [(dataset, _dt.date.fromisoformat(snapshot_date), now)]
    spark.createDataFrame(row, LOG_SCHEMA).write.insertInto(table)
