"""Latest weight per entity-concept pair, maintained from a stream of snapshot rows.

The stream is aggregated with a stateful ``groupBy`` whose state store keeps,
per pair, the greatest ``(dt, weight)`` seen so far; ``update`` mode emits only
the pairs a micro-batch changed.  Each batch's changes are upserted into the
output as a new version: ``foreachBatch`` writes them into a fresh attempt
folder of that batch id, and a batch that already has a completed attempt is
skipped when a restarted query replays it.  Nothing is overwritten or deleted.
The current table is each pair's row from its newest version.  Because the
kept value is a maximum, arrival order does not change the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from prodgraph.streaming.feeds import run_query

WEIGHT_ROW_SCHEMA = StructType(
    [
        StructField("entity", StringType(), True),
        StructField("concept", LongType(), True),
        StructField("weight", DoubleType(), True),
        StructField("dt", StringType(), True),
    ]
)


def latest_weight_updates(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per pair, the usable row with the greatest date, ties to the greatest weight."""
    usable = rows.where(F.col("weight").isNotNull() & ~F.isnan("weight"))
    return (
        usable.groupBy("entity", "concept")
        .agg(F.max(F.struct("dt", "weight")).alias("best"))
        .select("entity", "concept", F.col("best.dt").alias("dt"), F.col("best.weight").alias("weight"))
    )


def _completed_attempts(spark: SparkSession, output: str) -> dict[int, str]:
    """One completed attempt folder per batch id (the first by name if a batch ran twice)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{output}/batch_id=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        batch = int(folder.getParent().getName().split("=", 1)[1])
        name = folder.toString()
        if batch not in found or name < found[batch]:
            found[batch] = name
    return found


def maintain_latest_weights(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    max_batches: int | None = None,
) -> int:
    """Run the latest-weight query over the Parquet files under ``source``."""
    rows = (
        spark.readStream.schema(WEIGHT_ROW_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(source)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id in _completed_attempts(session, output):
            return
        batch.write.parquet(f"{output}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (
        latest_weight_updates(rows)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, max_batches)


def current_weights(spark: SparkSession, output: str) -> DataFrame:
    """One row per pair from its newest committed version."""
    attempts = _completed_attempts(spark, output)
    if not attempts:
        return spark.createDataFrame([], "entity string, concept bigint, dt string, weight double")
    versions = spark.read.schema(
        "entity string, concept bigint, dt string, weight double"
    ).parquet(*attempts.values()).withColumn(
        "_v", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("long")
    )
    best = versions.groupBy("entity", "concept").agg(F.max(F.struct("_v", "dt", "weight")).alias("r"))
    return best.select("entity", "concept", F.col("r.dt").alias("dt"), F.col("r.weight").alias("weight"))
