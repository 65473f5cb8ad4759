"""Quality rules: how much of a text lies in repeated word sequences and lines.

Rolling hashes of several n-gram lengths find what repeats inside one text.  A
text is kept when it has enough words and the share of its characters inside
repeats stays under a limit for each length, and for whole lines.  A text made
largely of symbols is rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from prodgraph.llm import text as T

MIN_WORDS = 10
REPEAT_WIDTH = 5
MAX_REPEAT_PERCENT = 20
# Highest share of word characters inside later copies of an n-gram, by n.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_SHARE = 0.30
SYMBOLS = b"#*$%&|<>"
MAX_SYMBOLS_PER_WORD = 0.25

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = ", ".join(f"{c} long" for c in COUNTS) + ", ngram_share double, line_share double, base_failed boolean, kept boolean"


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them are later copies of an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared = later.copy()
    shared[order[:-1][same]] = True
    return shared, later


def covered(at: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the windows that start ``at``."""
    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + width, minlength=n + 1)[: n + 1]
    return np.cumsum(edges)[:n] > 0


def measure(offsets: np.ndarray, data: np.ndarray, hasher: T.RunHash) -> dict[str, np.ndarray]:
    """The figures of each text in one chunk."""

    def per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return (sums[first[1:]] - sums[first[:-1]]).astype(np.int64)

    def in_text(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
        return T.mix(hashes + text * np.uint64(T.MIX[0]))

    starts, ends, first = T.runs(T.white_space_words()[data], offsets)
    n = len(starts)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    chars = points[ends] - points[starts]
    hashes = in_text(first, hasher(data, starts, ends))
    word_chars = per_text(first, chars)
    total = np.maximum(word_chars, 1)

    ngram_share, over = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, bool)
    for width, most in MAX_NGRAM_SHARE.items():
        at, keys = T.windows(hashes, first, width)
        shared, later = repeats(keys)
        if width == REPEAT_WIDTH:
            n_repeat_words = per_text(first, covered(at[shared], width, n))
        share = per_text(first, chars * covered(at[later], width, n)) / total
        ngram_share = np.maximum(ngram_share, share)
        over |= share > most

    line_starts, line_ends, first_line = T.runs(data != 10, offsets)
    words_before = np.searchsorted(starts, np.stack([line_starts, line_ends]))
    full = np.flatnonzero(words_before[1] > words_before[0])
    line_starts, line_ends, first_line = line_starts[full], line_ends[full], np.searchsorted(full, first_line)
    _, later = repeats(in_text(first_line, hasher(data, line_starts, line_ends)))
    line_chars = np.concatenate([[0], np.cumsum(chars)])[np.searchsorted(starts, np.stack([line_starts, line_ends]))]
    line_share = per_text(first_line, (line_chars[1] - line_chars[0]) * later) / total

    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    n_symbols = per_text(offsets, symbol[data])
    n_words = np.diff(first)
    over |= (line_share > MAX_LINE_SHARE) | (n_symbols > MAX_SYMBOLS_PER_WORD * n_words)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": per_text(first_line, later),
        "n_repeat_words": n_repeat_words,
        "ngram_share": ngram_share,
        "line_share": line_share,
        "base_failed": base_failed,
        "kept": ~(base_failed | over),
    }


def judge(texts: pa.Array, hasher: T.RunHash) -> pa.StructArray:
    """One struct per text with the fields of ``SCHEMA``."""
    none = np.zeros(1, np.int64), np.zeros(0, np.uint8)
    parts = [measure(offsets, data, hasher) for _, offsets, data in T.chunks(texts)] or [measure(*none, hasher)]
    columns = {k: pa.array(np.concatenate([p[k] for p in parts])) for k in parts[0]}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def quality(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into`` that measures and judges each ``text``.

    The struct holds word, symbol and repeat counts, the largest share of
    characters in repeated n-grams (``ngram_share``) and lines
    (``line_share``), ``base_failed`` (too short or too repetitive) and ``kept``.

    Each text is judged by itself, so repeated rows get equal results and no
    rows move between tasks.  Null and empty texts have no words and are not
    kept.  A column already named ``into`` is replaced; all others stay.
    """
    docs = docs.drop(into)
    names = docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = T.RunHash()
        for batch in batches:
            found = judge(batch.column(names.index(text)), hasher)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*names, into])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(into, StructType.fromDDL(SCHEMA))]))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, all columns unchanged."""
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = T.RunHash()
        for batch in batches:
            yield batch.filter(judge(batch.column(at), hasher).field("kept"))

    return docs.mapInArrow(keep, docs.schema)
