"""Ready-made jobs over a folder of text tables, ``(spark, root) -> DataFrame``.

``root`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and the smaller tables that single jobs name.  Tokenizer files are
looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodgraph.llm import chat
from prodgraph.llm import contamination as C
from prodgraph.llm import licences as L
from prodgraph.llm import packing as P
from prodgraph.llm import prefix_tree as PT
from prodgraph.llm import quality as Q
from prodgraph.llm import quality_classifier as QC
from prodgraph.llm import secret_scan as S
from prodgraph.llm import repeats as R
from prodgraph.llm import shingle_join as J
from prodgraph.llm import token_files as TF
from prodgraph.llm import toxicity as TX
from prodgraph.session import work_dir


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select(*columns or ["*"])


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return Q.quality(documents(spark, root, "doc_id", "text")).select("doc_id", "quality.*")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in sequences of 2048, with a checksum per piece."""
    docs = documents(spark, root, "doc_id", "text")
    pieces = P.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "piece.*", F.crc32("piece.ids").alias("ids_crc32")).drop("ids")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's token ids to keyed files and reads them back with checksums."""
    path = work_dir(spark, "token-files")
    TF.write_token_files(documents(spark, root, "doc_id", "text"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = TF.scan_token_files(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document by kind and place, and how many look live."""
    docs = documents(spark, root, "doc_id", "source", "text")
    found = S.secrets(docs)
    place = lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])
    base = F.filter("spans", lambda s: s["kind"].isin(*S.BASE_KINDS))
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", k))).cast("long").alias(f"n_{k}") for k in S.BASE_KINDS]
    keyed = docs.select("doc_id", S.text_key(F.col("text")).alias("key")).join(found, "key", "left")
    keyed = keyed.select("doc_id", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))
    return keyed.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of which benchmark items."""
    docs, benchmark = documents(spark, root, "doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet")
    return C.overlap(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads the examples back, and digests their turns and trained replies."""
    read = chat.read_examples(chat.chat_examples(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("replies", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def id_digests(ends: DataFrame, size: int = 4096) -> DataFrame:
    """``(node, ends_sha256)``: a digest of each node's ``conv_id`` values in ascending order, joined by commas.

    Ids near each other are joined first, so that a node with very many is read in
    few rows and never held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    part = F.floor(F.col("conv_id") / size).alias("part")
    joined = ends.groupBy("node", part).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = joined.repartition("node").sortWithinPartitions("node", "part")
    return ordered.select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, others: DataFrame) -> DataFrame:
    """Every node of the conversations' prefix tree, with a digest of the conversations that end there."""
    tree, ends = PT.prefix_tree(turns, others)
    columns = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens")
    return tree.join(id_digests(ends), "node", "left").select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def held_out() -> Column:
    """Whether a document is kept from learning: about a third of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled(spark: SparkSession, root: str, label: str, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` documents that may be learned from."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).cast("int").alias("label"))
    usable = labels.where(~held_out() & F.col("label").isin(0, 1))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return documents(spark, root, "doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document for quality; a third of all ids is held out from learning."""
    docs = documents(spark, root, "doc_id", "text")
    vectors = QC.word_vectors(docs)
    model = QC.fit(labelled(spark, root, "quality", QC.MAX_FIT_DOCS), vectors)
    found = QC.score(docs, model, vectors)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document for toxicity; a third of all ids is held out from learning."""
    model = TX.fit(labelled(spark, root, "toxic", TX.MAX_FIT_DOCS))
    found = TX.score(documents(spark, root, "doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "toxicity.*")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among its near duplicates."""
    return J.components(documents(spark, root, "doc_id", "text"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence family of every paragraph of the documents that states one."""
    return L.licences(documents(spark, root, "doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share, by document."""
    return R.repeated_passages(documents(spark, root, "doc_id", "text"))
