"""Token-id files with keyed access.

A dataset is a folder of shards in ascending key order.  Each shard is one file:

* the raw ids of its documents, one after another: little-endian unsigned integers
  of 16 bits, or of 32 where the tokenizer has higher ids;
* a minimal perfect hash index that maps each document key to its entry: a
  fingerprint, the number of the key's first document, and how many it has;
* per document its key and where its ids end.

The folder names hold each shard's number, id count, and lowest and highest key, so
a shard's place in the whole dataset and the keys it may hold are known without
opening it.  A small table beside the shards says how many ids lie before each.
Spark writes and reads the files, so they can lie in any store that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodgraph.llm import text as T

SHARD_IDS = 8_000_000
ENCODED_BYTES = 2 << 20  # text that is encoded at once, which takes many times its size
READ_IDS = 1_000_000  # ids that are handed on at once when a shard is read
END = b"TIDS"
NO_KEY = np.iinfo(np.int64).min
ENTRY = np.dtype([("fingerprint", "<u4"), ("document", "<u4"), ("count", "<u4")])
NAMED = ["shard", "n_ids", "lowest", "highest"]  # told by the folder names
HEAD = np.dtype([("width", "<u8"), ("ids", "<u8"), ("documents", "<u8"), ("keys", "<u8"), ("levels", "<u8")])


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (T.mix(keys.view(np.uint64) + np.uint64((level + 1) * T.MIX[0] % 2**64)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (T.mix(keys.view(np.uint64) ^ np.uint64(T.MIX[1])) >> np.uint64(32)).astype("<u4")


class PerfectHash:
    """Maps n different 64-bit keys to 0..n-1, in levels of bits.

    A level sets the bit of each key that shares its slot with no other; the rest
    go on to the next level.  A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in levels])]).astype(np.int64)
        self.ranks = np.cumsum(np.concatenate([np.zeros(1, np.int64), *levels]))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            slots = _slots(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; -1 for keys that no level holds."""
        found = np.full(len(keys), -1, np.int64)
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            slots = _slots(keys[open_], level, len(bits))
            hit = bits[slots]
            found[open_[hit]] = self.ranks[self.starts[level] + slots[hit]]
        return found


def write_shard(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One shard of documents in ascending key order.  ``keys`` may repeat; ids are stored as wide as they come."""
    distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
    index = PerfectHash.build(distinct)
    entries = np.zeros(len(distinct), ENTRY)
    at = index(distinct)
    entries["fingerprint"][at], entries["document"][at], entries["count"][at] = _fingerprints(distinct), first, counts
    head = np.array([(ids.itemsize, len(ids), len(keys), len(distinct), len(index.levels))], HEAD)
    return b"".join(
        [
            ids.astype(f"<u{ids.itemsize}").tobytes(),
            np.array([len(x) for x in index.levels], "<u8").tobytes(),
            *(np.packbits(x).tobytes() for x in index.levels),
            entries.tobytes(),
            keys.astype("<i8").tobytes(),
            np.cumsum(sizes).astype("<u8").tobytes(),
            head.tobytes(),
        ]
    )


class Shard:
    """Reads one shard file."""

    def __init__(self, content: bytes):
        end = len(content) - len(END)
        if content[end:] != END:
            raise ValueError("not a complete token-id file")
        head = np.frombuffer(content, HEAD, 1, end - HEAD.itemsize)[0]
        width, n_ids, n, n_keys, n_levels = (int(x) for x in head)
        self.ids = np.frombuffer(content, f"<u{width}", n_ids)
        at = width * n_ids
        widths = np.frombuffer(content, "<u8", n_levels, at)
        at += 8 * n_levels
        levels = []
        for width in map(int, widths):
            levels.append(np.unpackbits(np.frombuffer(content, np.uint8, width // 8, at)).astype(bool))
            at += width // 8
        self.index = PerfectHash(levels)
        self.entries = np.frombuffer(content, ENTRY, n_keys, at)
        at += ENTRY.itemsize * n_keys
        self.keys = np.frombuffer(content, "<i8", n, at)
        self.bounds = np.concatenate([[0], np.frombuffer(content, "<u8", n, at + 8 * n)]).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(first document, number of documents)`` of each key; the number is 0 for absent keys."""
        slots = self.index(keys)
        entries = self.entries[slots] if len(self.entries) else np.zeros(len(keys), ENTRY)
        known = (slots >= 0) & (entries["fingerprint"] == _fingerprints(keys))
        return entries["document"].astype(np.int64), np.where(known, entries["count"], 0).astype(np.int64)

    def document(self, number: int) -> np.ndarray:
        return self.ids[self.bounds[number] : self.bounds[number + 1]]

    def documents(self, wanted: list[int] | None = None) -> Iterator[pa.RecordBatch]:
        """``(key, place, ids)`` of all documents or those with ``wanted`` keys, about ``READ_IDS`` ids at a time."""
        first, count = self.find(np.unique(self.keys if wanted is None else np.array(wanted, np.int64)))
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        ends = np.cumsum(np.diff(self.bounds)[at])
        for some in np.split(at, np.flatnonzero(np.diff(ends // READ_IDS)) + 1):
            ids = [self.document(i) for i in some]
            sizes = np.cumsum([0, *map(len, ids)])
            columns = {
                "key": pa.array(self.keys[some], mask=self.keys[some] == NO_KEY),
                "place": pa.array(self.bounds[some]),
                "ids": T.binaries(4 * sizes, np.concatenate([np.zeros(0, "<u4"), *ids]).astype("<u4")),
            }
            yield pa.RecordBatch.from_pydict(columns)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", shard_ids: int = SHARD_IDS
) -> None:
    """Encodes every ``text`` and writes the shards to ``path``, in ascending ``key`` order.

    ``tokenizer`` names a file of the tokenizers library on the driver.
    ``end_id`` closes each document; a null or empty text gives it alone.  A
    shard closes once it holds ``shard_ids`` ids, so only a longer document makes
    a larger one.  Repeated keys are all kept, in input order; null keys come
    first and are stored under the smallest integer.
    """
    loaded, spark = Tokenizer.from_file(tokenizer), docs.sparkSession
    model = loaded.to_str()
    stored = np.min_scalar_type(max(*loaded.get_vocab().values(), end_id, 256))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, number = T.encoder(model), TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            keys, sizes, ids = map(np.concatenate, zip(*held))
            held.clear()
            names = {"shard": [number], "n_ids": [len(ids)], "lowest": [keys[0]], "highest": [keys[-1]]}
            return pa.RecordBatch.from_pydict(names | {"content": [write_shard(keys, sizes, ids)]})

        for batch in T.slices(batches, 1, ENCODED_BYTES):
            keys = batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            bounds, ids = encode_texts(batch.column(1), end_id)
            low = 0
            while low < len(keys):
                room = shard_ids - sum(len(x[2]) for x in held)
                high = min(len(keys), int(np.searchsorted(bounds, bounds[low] + room)))
                high = max(high, low + 1)
                held.append((keys[low:high], np.diff(bounds[low : high + 1]), ids[bounds[low] : bounds[high]].astype(stored)))
                low = high
                if sum(len(x[2]) for x in held) >= shard_ids:
                    yield close()
                    number += 1
        if held:
            yield close()

    ordered = (
        docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
        .withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange(parts, "key", "row")
        .sortWithinPartitions("key", "row")
    )
    shards = ordered.select("key", "text").mapInArrow(encode, f"{', '.join(f'{name} long' for name in NAMED)}, content binary")
    shards.select(*NAMED, F.col("content").cast("string")).write.partitionBy(*NAMED).option("lineSep", END.decode()).text(f"{path}/shards")

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shard_files(spark, path).select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    starts.write.parquet(f"{path}/starts")


def shard_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards with what their folder names tell; a dataset without documents has none."""
    files = spark.read.format("binaryFile").load(f"{path}/shards")
    named = (F.col(name) if name in files.columns else F.lit(None) for name in NAMED)
    return files.select("content", *(column.cast("long").alias(name) for column, name in zip(named, NAMED)))


def read_shards(files: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """``(shard, key, place, ids)`` of the documents in ``files``, or of those with ``wanted`` keys.

    ``ids`` are 32 bits wide whatever the files hold.

    Each key is looked up through its shard's index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0), batch.column(1)):
                for documents in Shard(content.as_py()).documents(wanted):
                    yield documents.add_column(0, "shard", pa.array(np.full(len(documents), number.as_py())))

    return files.select("shard", "content").mapInArrow(read, "shard long, key long, place long, ids binary")


def scan_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset: ``key``, ``start`` (ids before it), ``n_tokens``, ``ids`` (binary)."""
    starts = spark.read.parquet(f"{path}/starts")
    return read_shards(shard_files(spark, path)).join(starts, "shard").select(
        "key", (F.col("before") + F.col("place")).alias("start"), (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def find_documents(spark: SparkSession, path: str, keys: list[int | None]) -> DataFrame:
    """``(key, ids)`` of the documents with these ``keys``; absent keys give no rows.

    Only shards whose range of keys holds one of them are opened.
    """
    wanted = [NO_KEY if key is None else key for key in keys]
    within = F.exists(F.array(*map(F.lit, wanted)).cast("array<bigint>"), lambda key: key.between(F.col("lowest"), F.col("highest")))
    return read_shards(shard_files(spark, path).where(within), wanted).select("key", "ids")
