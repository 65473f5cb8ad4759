"""Load monitoring and history over the dated source tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows per table and snapshot date (NULLs equal each other).

    One two-level aggregation per table: distinct rows with their counts, then per
    date; the partial aggregates keep a hot date from overloading a task.
    """
    out = None
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        counted = per_row.groupBy("dt").agg(
            F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        part = counted.select(F.lit(name).alias("table"), "dt", "rows", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def source_freshness(tables: Mapping[str, DataFrame], as_of: str | _dt.date, max_lag_days: int = 2) -> DataFrame:
    """Each table's newest snapshot date, its lag behind ``as_of`` in days, and a staleness flag."""
    day = F.lit(str(as_of)).cast("date")
    out = None
    for name, df in tables.items():
        part = df.agg(F.max(F.to_date("dt", "yyyy-MM-dd")).alias("latest_dt")).select(
            F.lit(name).alias("table"), "latest_dt"
        )
        out = part if out is None else out.unionByName(part)
    lag = F.datediff(day, F.col("latest_dt"))
    return out.select(
        "table", "latest_dt", lag.cast("int").alias("lag_days"), (lag > max_lag_days).alias("stale")
    )


def attribute_history(
    df: DataFrame, key: str, attributes: list[str], date_col: str = "dt"
) -> DataFrame:
    """Validity-dated versions of a key's attribute state across its own snapshot dates.

    The state on a date is the set of distinct attribute tuples (NULL equal to
    NULL).  A version is a longest run of consecutive dates with equal states;
    ``valid_to`` is the first date of the next run, NULL for the current one.
    """
    states = (
        df.select(key, date_col, *attributes)
        .distinct()
        .groupBy(key, date_col)
        .agg(F.array_sort(F.collect_list(F.struct(*attributes))).alias("_state"))
    )
    by_date = Window.partitionBy(key).orderBy(date_col)
    runs = states.withColumn(
        "_new", F.when(F.lag("_state").over(by_date).eqNullSafe(F.col("_state")), 0).otherwise(1)
    ).withColumn("_run", F.sum("_new").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy(key, "_run").agg(
        F.min(date_col).alias("_from"), F.first("_state").alias("_state")
    )
    by_run = Window.partitionBy(key).orderBy("_run")
    dated = versions.withColumn("_to", F.lead("_from").over(by_run))
    return dated.select(
        key,
        F.inline("_state"),
        F.to_date("_from", "yyyy-MM-dd").alias("valid_from"),
        F.to_date("_to", "yyyy-MM-dd").alias("valid_to"),
        F.col("_to").isNull().alias("is_current"),
    )
