"""Packing: documents as one stream of token ids, cut into windows of equal length.

The first pass writes each document's ids with its place inside its partition.
Running sums over the partitions' token totals turn these places into places in
the whole stream.  The second pass cuts the stream at fixed intervals and
records where each document's pieces lie.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from prodgraph.llm import text as T
from prodgraph.session import work_dir

WINDOW = 2048
PLACE = "part int, place long, ids binary"
PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes documents to ``path`` as Parquet with ids in place of the last column, their text.

    ``ids`` holds little-endian unsigned 32-bit integers, ``end_id`` last;
    ``place`` counts the ids before the document within partition ``part``.
    """
    model = Tokenizer.from_file(tokenizer).to_str()
    fields = [*docs.schema.fields[:-1], *StructType.fromDDL(PLACE).fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, place = T.encoder(model), 0
        part = TaskContext.get().partitionId()
        for batch in T.slices(batches, -1):
            bounds, ids = encode_texts(batch.columns[-1], end_id)
            parts = pa.array(np.full(len(batch), part, np.int32))
            columns = [*batch.columns[:-1], parts, pa.array(place + bounds[:-1]), T.binaries(bounds * 4, ids)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])
            place += int(bounds[-1])

    docs.mapInArrow(encode, StructType(fields)).write.option("compression", "zstd").parquet(path)


def pack(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The pieces of ``docs`` in windows of ``window`` ids, one row per piece.

    Each row has the columns of its document but ``text``, and a struct
    ``piece``: ``start`` and ``length`` within the document's ``doc_tokens``
    ids, the ``sequence_id`` and ``offset`` where they lie, and the ``ids`` as
    little-endian unsigned 32-bit integers.
    Windows are full but for the last one; a document may span many.

    ``tokenizer`` names a file of the tokenizers library on the driver.  Null
    and empty texts give ``end_id`` alone.  Repeated rows are packed as often as
    they occur.  A column already named ``piece`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("piece")
    names = [c for c in docs.columns if c != text]
    numbered = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate([*names, text])))
    path = work_dir(spark, "packing")
    write_ids(numbered, path, tokenizer, end_id)
    stored = spark.read.parquet(path)

    totals = stored.groupBy("part").agg(F.sum(F.length("ids")).alias("size")).orderBy("part").collect()
    before = dict(zip([r.part for r in totals], itertools.accumulate((r.size // 4 for r in totals), initial=0)))
    fields = [*stored.schema.fields[: len(names)], StructField("piece", StructType.fromDDL(PIECE))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, places, blobs = batch.columns[-3:]
            bounds, data = T.text_buffers(blobs)
            sizes = np.diff(bounds) // 4
            first = np.array([before[p] for p in parts.to_pylist()], np.int64) + places.to_numpy()
            count = (first + sizes - 1) // window - first // window + 1
            row = np.repeat(np.arange(len(sizes)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.maximum(first[row], (first[row] // window + nth) * window)
            end = np.minimum((first + sizes)[row], (begin // window + 1) * window)
            cuts = np.concatenate([[0], np.cumsum(end - begin)])
            numbers = (begin - first[row], end - begin, sizes[row], begin // window, begin % window)
            columns = [*map(pa.array, numbers), T.binaries(cuts * 4, data[bounds[0] : bounds[-1]])]
            piece = pa.StructArray.from_arrays(columns, fields[-1].dataType.names)
            kept = [c.take(pa.array(row)) for c in batch.columns[: len(names)]]
            yield pa.RecordBatch.from_arrays([*kept, piece], [f.name for f in fields])

    return stored.mapInArrow(cut, StructType(fields)).toDF(*names, "piece")


def sequences(pieces: DataFrame) -> DataFrame:
    """The windows themselves: ``sequence_id``, ``ids``, and the offset of each piece in ``bounds``."""
    ordered = F.array_sort(F.collect_list(F.struct("piece.offset", "piece.ids")))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids))
    return (
        pieces.groupBy("piece.sequence_id")
        .agg(ordered.alias("parts"))
        .select("sequence_id", joined.alias("ids"), F.col("parts.offset").alias("bounds"))
    )
