"""Session helpers: a local session for development, and shared work folders.

Work that must outlive a task (checkpoints that cut lineage, staged tables) goes
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  It is
read from the session; only when it is unset (a local run) is one chosen under
the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "prodgraph") -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if only the configuration names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    chosen = configured or f"{_warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(chosen)
    return (sc.getCheckpointDir() or chosen).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work area for one run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or f"{_warehouse(spark)}/_work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work area and read back, for results that are used more than once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
