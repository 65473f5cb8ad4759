"""Continuous ingestion of text-feed files.

Files under a feed root are read as a file stream with a fixed schema (never
inferred).  The file source takes new files oldest first by modification time,
so files that arrive late for an older date are still picked up.  Each
micro-batch is parsed with the batch parsers; good rows and rejected lines
(with their reason) go to one Parquet output through Spark's file sink,
partitioned by ``outcome``.  The sink's commit log makes every file's rows
visible exactly once, also across restarts, and progress (which files were
taken) lives in the query's checkpoint folder.  Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from prodgraph.operators import dictionaries as D
from prodgraph.sources.feeds import relative_path

TEXT_SCHEMA = StructType([StructField("value", StringType(), True)])


def feed_file_stream(
    spark: SparkSession, root: str, pattern: str, files_per_batch: int = 4
) -> DataFrame:
    """Stream ``(path, modified_ts, line)`` rows of the files matching ``root/pattern``."""
    base = root.rstrip("/")
    raw = (
        spark.readStream.schema(TEXT_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .text(f"{base}/{pattern}")
    )
    return raw.select(
        relative_path(F.col("_metadata.file_path"), base).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        F.col("value").alias("line"),
    )


def completed_batches(query) -> int:
    """Micro-batches of a running or finished query that read input."""
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def run_query(writer, max_batches: int | None = None) -> int:
    """Start a streaming write and run it over all available input, or stop after ``max_batches``.

    Stopping early behaves like a lost driver: the batch in flight may be cut
    off, and a restart from the same checkpoint replays it.  Returns the number
    of micro-batches that read input in this run.
    """
    if max_batches is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
        return completed_batches(q)
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        while completed_batches(q) < max_batches and q.isActive:
            try:
                q.awaitTermination(0.2)
            except StreamingQueryException:
                if completed_batches(q) < max_batches:
                    raise
    finally:
        q.stop()
    return completed_batches(q)


def _date_from_path(path: F.Column, index: int) -> F.Column:
    return F.try_to_timestamp(F.get(F.split(path, "/", -1), index), F.lit("yyyy-MM-dd")).cast("date")


def _file_sink(frame: DataFrame, output: str, checkpoint: str):
    return (
        frame.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )


def _outcomes(parsed: DataFrame) -> DataFrame:
    """Parsed lines told apart by ``outcome``; a rejected one has only what ``reject`` says of it."""
    bad = F.col("reject").isNotNull()
    data = [F.when(~bad, F.col(c)).alias(c) for c in parsed.columns if c != "reject"]
    return parsed.select(F.when(bad, "rejected").otherwise("good").alias("outcome"), *data, "reject.*")


def word_id_outcomes(lines: DataFrame) -> DataFrame:
    """Word-id lines as good rows and rejects in one frame, each line parsed once."""
    dated = lines.withColumn("dt", _date_from_path(F.col("path"), 1))
    return _outcomes(D.parsed_word_ids(dated, carry=("dt",)))


def lower_word_outcomes(lines: DataFrame) -> DataFrame:
    """Relation lines as narrower-word rows and rejects in one frame, each line parsed once."""
    parsed = D.parsed_relations(lines)
    lower = D.lower_rows(parsed).columns
    relation, words = F.lit("lower").alias("relation"), F.array_join("items", ",").alias("word_list")
    return _outcomes(parsed.select("*", relation, words).select(*lower, "reject"))


def ingest_word_ids(
    spark: SparkSession, feed_root: str, output: str, checkpoint: str,
    max_batches: int | None = None, files_per_batch: int = 4,
) -> int:
    """Stream the word-id feed files into dated ``(dt, id, product_word)`` rows plus rejects."""
    stream = feed_file_stream(spark, feed_root, "wordfeed/*/word2id/*", files_per_batch)
    return run_query(_file_sink(word_id_outcomes(stream), output, checkpoint), max_batches)


def ingest_lower_words(
    spark: SparkSession, feed_root: str, output: str, checkpoint: str,
    max_batches: int | None = None, files_per_batch: int = 4,
) -> int:
    """Stream the relation feed files into narrower-word rows labelled by version and category."""
    stream = feed_file_stream(spark, feed_root, "relation/*/*/*", files_per_batch)
    return run_query(_file_sink(lower_word_outcomes(stream), output, checkpoint), max_batches)


def committed(spark: SparkSession, output: str, outcome: str = "good") -> DataFrame:
    """Rows the file sink committed for one outcome (its commit log hides unfinished files)."""
    return spark.read.parquet(output).where(F.col("outcome") == outcome).drop("outcome")
