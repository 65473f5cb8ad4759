"""Tab-separated text feeds.

A feed is a set of UTF-8 files without header or quoting.  Lines are held as
``(path, modified_ts, line)`` rows, ``path`` relative to the feed root, which is
what :func:`read_text_feed` produces from files and what the ``feed_lines``
table already holds.  Three feeds share the root and are told apart by path:

* ``wordfeed/<date>/word2id/<file>``: ``word<TAB>id``
* ``similar/<date>/<sub folder>/<file>``: ``word<TAB>word:score,...``
* ``relation/version=<version>/<key>=<category>/<file>``: ``word<TAB>narrower:score,...``

Field splitting uses ``split`` on a tab, never the CSV reader, which would treat
``"`` as a quote and empty fields as NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from prodgraph.functions.columns import strip_trailing

FEED_LINE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modified_ts", TimestampType(), False),
        StructField("line", StringType(), False),
    ]
)


def read_text_feed(spark: SparkSession, root: str, pattern: str = "*/*/*/*") -> DataFrame:
    """Read feed files under ``root`` matching ``pattern`` into ``(path, modified_ts, line)`` rows.

    ``path`` is the file path relative to ``root`` (percent-decoding undone, a
    literal ``+`` kept); ``modified_ts`` is the file's modification time.  The
    default pattern covers all three feeds, whose files sit four folders deep.
    Folder names are never parsed as partition values (``category=007`` stays text).
    """
    base = root.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(f"{base}/{pattern}", lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified_ts"),
            F.col("value").alias("line"),
        )
    )
    return raw.select(relative_path(F.col("file_path"), base).alias("path"), "modified_ts", "line")


STORE = r"\A[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def relative_path(file_path: Column, base: str) -> Column:
    """A file URI made relative to ``base`` and percent-decoded (``+`` protected first).

    Scheme and authority are left out of both, so ``base`` may name them or not.
    """
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    no_scheme = F.regexp_replace(decoded, STORE, "")
    base_plain = re.sub(STORE, "", base).strip("/")
    return F.regexp_replace(F.regexp_replace(no_scheme, r"\A/+", ""), r"\A\Q" + base_plain + r"\E/", "")


def scan_delimited(
    spark: SparkSession, glob: str, fields: list[str], sep: str = "\t", root: str | None = None
) -> DataFrame:
    """Read text files by glob and take named fields by position.

    No header, quoting or trimming; trailing separators are removed first and
    extra fields are ignored.  A field beyond the end of a line is NULL, and
    ``_n`` holds the number of fields so callers can reject short lines.  With
    ``root``, ``path`` is the file path relative to it.
    """
    raw = spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("_file"), F.col("value").alias("line")
    )
    parts = F.split(strip_trailing(F.col("line"), sep), _quote_sep(sep), -1)
    path = relative_path(F.col("_file"), root) if root is not None else F.col("_file")
    return raw.select(
        path.alias("path"),
        "line",
        *[F.get(parts, i).alias(name) for i, name in enumerate(fields)],
        F.size(parts).alias("_n"),
    )


def _quote_sep(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)


def split_fields(line: Column | str) -> Column:
    """Tab-separated fields of a line after its trailing tabs are removed; extra fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(strip_trailing(c, "\t"), "\t", -1)


def word_id_lines(lines: DataFrame, date: str) -> DataFrame:
    """Lines of the word-id feed for one date."""
    return lines.where(F.col("path").startswith(f"wordfeed/{date}/word2id/"))


def similar_lines(lines: DataFrame, date: str) -> DataFrame:
    """Lines of the similar-word feed for one date, every sub folder."""
    return lines.where(F.col("path").startswith(f"similar/{date}/"))


def _folder_value(folder: Column) -> Column:
    # Text after the first '=' of a key=value folder; the key name is not checked.
    return F.regexp_extract(folder, r"(?s)\A[^=]*=(.*)\z", 1)


def with_path_labels(lines: DataFrame) -> DataFrame:
    """Add ``product_version`` and ``category`` from a relation file's two ``key=value`` folders.

    Labels come from each file's own path, so one read can cover many versions and
    categories; values stay text (``007`` is not turned into 7).
    """
    parts = F.split(F.col("path"), "/", -1)
    return lines.withColumn("product_version", _folder_value(F.get(parts, 1))).withColumn(
        "category", _folder_value(F.get(parts, 2))
    )


def relation_lines(lines: DataFrame, version: str | None = None) -> DataFrame:
    """Relation feed lines labelled with version and category, for one version or all.

    Version folders are named ``version=``; others under ``relation/`` are left alone.
    """
    prefix = "relation/version=" if version is None else f"relation/version={version}/"
    return with_path_labels(lines.where(F.col("path").startswith(prefix)))
