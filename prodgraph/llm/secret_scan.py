"""Secret scans that weigh how widely a credential is copied.

Patterns find candidates in whole texts.  Over the corpus each candidate's
digest is counted by distinct repositories and owners: what many owners share is
an example from documentation, what one or a few have looks live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from prodgraph.session import work_dir

# kind: (pattern, its group that holds the secret, shortest secret)
PATTERNS = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", 0, 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0),
}
BASE_KINDS = ("assign", "access", "hex")
EXAMPLE_OWNERS = 5
MARK = "[REDACTED]"
SPANS = "array<struct<rank:int,kind:string,begin:int,end:int,secret:string>>"


def find_spans(text: str, patterns: dict[str, re.Pattern]) -> list[dict]:
    """Candidates of each kind, leftmost first and not overlapping within a kind."""
    spans = []
    for rank, (kind, (_, group, shortest)) in enumerate(PATTERNS.items()):
        for match in patterns[kind].finditer(text):
            if len(match[group]) >= shortest:
                spans.append({"rank": rank, "kind": kind, "begin": match.start(), "end": match.end(), "secret": match[group]})
    return spans


def candidates(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (last column: the text) that hold candidates, with ``spans`` in the text's place."""
    names = [*texts.columns[:-1], "spans"]
    numbers, words = dict.fromkeys(["rank", "begin", "end"], pa.int32()), dict.fromkeys(["kind", "secret"], pa.string())
    kind = pa.list_(pa.struct([(k, (numbers | words)[k]) for k in ("rank", "kind", "begin", "end", "secret")]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = {k: re.compile(p) for k, (p, _, _) in PATTERNS.items()}
        for batch in batches:
            spans = [find_spans(t.as_py() or "", patterns) for t in batch.columns[-1]]
            found = pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], names)
            yield found.filter(pa.array([bool(s) for s in spans], pa.bool_()))

    fields = [*texts.schema.fields[:-1], StructField("spans", DataType.fromDDL(SPANS))]
    return texts.mapInArrow(scan, StructType(fields))


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def secrets(docs: DataFrame, text: str = "text", repository: str = "source", owner: str = "source") -> DataFrame:
    """The secrets of each different text that has any: ``key`` (its MD5) and ``spans``.

    A span has its ``kind``, ``begin`` and ``end`` in code points (end
    exclusive), the numbers of distinct repositories and owners whose texts
    hold the same secret, and ``live``: fewer than ``EXAMPLE_OWNERS`` owners.
    Spans are sorted by begin, then kind.  Null repositories and owners count
    as none, so a secret seen only there is live.  Null and empty texts have no
    secrets.
    """
    columns = text_key(F.col(f"`{text}`")).alias("key"), F.col(f"`{repository}`").alias("repository"), F.col(f"`{owner}`").alias("owner")
    path = work_dir(docs.sparkSession, "secrets")
    candidates(docs.select(*columns, F.col(f"`{text}`").alias("text"))).write.parquet(path)
    found = docs.sparkSession.read.parquet(path).select("*", F.explode("spans").alias("span")).withColumn("digest", F.sha2("span.secret", 256))
    spread = found.groupBy("digest").agg(
        F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners")
    )
    once = found.select("key", "digest", F.col("span").dropFields("secret").alias("span")).distinct()
    weighed = once.join(spread, "digest").select(
        "key",
        F.struct(
            "span.begin", "span.rank", "span.kind", "span.end", "n_repositories", "n_owners", (F.col("n_owners") < EXAMPLE_OWNERS).alias("live")
        ).alias("span"),
    )
    return weighed.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def redact(docs: DataFrame, text: str = "text", repository: str = "source", owner: str = "source") -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by a mark; all rows and columns stay."""
    live = F.filter("spans", lambda s: s.live)
    found = secrets(docs, text, repository, owner).select("key", live.alias("live")).where(F.size("live") > 0)
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_key(F.col(f"`{text}`")).alias("key"))
    whole = F.col("row").getField(text)

    def step(done: Column, span: Column) -> Column:
        between = F.substring(whole, done["at"] + 1, F.greatest(span["begin"] - done["at"], F.lit(0)))
        mark = F.when(span["end"] > done["at"], MARK).otherwise("")
        return F.struct(F.concat(done["out"], between, mark).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate("live", start, step, lambda done: F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole))))
    joined = marked.join(found, "key", "left")
    clean = F.when(F.col("live").isNull(), whole).otherwise(clean)
    return joined.select(*((clean if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))
