"""Product-word dictionary builders over the text feeds.

Each parser returns ``(good, rejects)``: ``good`` holds the parsed rows and
``rejects`` the lines that failed, with ``feed``, ``path``, ``line`` and the
first failing check as ``reason``.  Both come from the same expressions, so good
plus rejected always equals the lines read.

Rules shared by all feeds: trailing tabs are removed, fields are split on tab,
extra fields are ignored, nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodgraph.functions.columns import strict_long, strip_scores, strip_trailing
from prodgraph.schemas import WORD_RELATION_COLUMNS
from prodgraph.sources.feeds import relation_lines, similar_lines, split_fields, word_id_lines

def split_malformed(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split a frame by a reason expression: rows where it is NULL are good, the rest rejected.

    Both outputs come from the same expression, so good plus rejected always
    equals the input; the rejects carry the reason in ``reason``.
    """
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def explode_scored_list(df: DataFrame, keys: list[str], items: str, out: str = "item") -> DataFrame:
    """One row per listed item with its score suffix removed; empty items are skipped.

    ``items`` is an array column of ``word:score`` texts (already split).
    """
    return df.select(*keys, F.explode(strip_scores(F.col(items))).alias(out)).where(F.col(out) != "")


def group_concat(df: DataFrame, keys: list[str], value: str, out: str = "word_list") -> DataFrame:
    """Comma-join each group's values in code-point order, repeats kept.

    ``collect_list`` is combined on the map side, so the shuffle carries one
    partial list per map task and key.
    """
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_list(value)), ",").alias(out))


def _split(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("line"))
    return lines.withColumn("_fields", fields).withColumn("_n", F.size(F.col("_fields")))


def _judged(parsed: DataFrame, feed: str, reason: Column, *columns: Column | str) -> DataFrame:
    """The parsed columns plus ``reject``: what to report of a bad line, NULL for a good one."""
    reject = F.struct(F.lit(feed).alias("feed"), "path", "line", reason.alias("reason"))
    return parsed.select(*columns, F.when(reason.isNotNull(), reject).alias("reject"))


def good_and_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed lines as ``(good, rejects)``.

    Give it the written result of a ``parsed_*`` function to use both without parsing
    the feed twice.
    """
    good, bad = split_malformed(parsed, F.col("reject.reason"))
    return good.drop("reject"), bad.select("reject.*")


# ---------------------------------------------------------------- word ids


def parsed_word_ids(lines: DataFrame, date: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """``word<TAB>id`` lines as ``(id, product_word, reject)``; the id must be a strict signed 64-bit integer.

    With ``date`` the lines are first narrowed to ``wordfeed/<date>/word2id/``;
    ``carry`` names input columns kept in front.
    """
    p = _split(word_id_lines(lines, date) if date is not None else lines)
    ident = strict_long(F.get(F.col("_fields"), 1))
    reason = F.when(F.col("_n") < 2, F.lit("fields")).when(ident.isNull(), F.lit("id"))
    return _judged(p, "word_ids", reason, *carry, ident.alias("id"), F.get(F.col("_fields"), 0).alias("product_word"))


def word_ids(
    lines: DataFrame, date: str | None = None, carry: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """The good rows of :func:`parsed_word_ids` and the rejects."""
    return good_and_rejects(parsed_word_ids(lines, date, carry))


# ---------------------------------------------------------------- similar words


def parsed_similar_words(lines: DataFrame, date: str | None = None) -> DataFrame:
    """``word<TAB>list`` lines as ``(word, similar_words, reject)``; the list is kept verbatim."""
    p = _split(similar_lines(lines, date) if date is not None else lines)
    reason = F.when(F.col("_n") < 2, F.lit("fields"))
    field = lambda i: F.get(F.col("_fields"), i)
    return _judged(p, "similar_words", reason, field(0).alias("word"), field(1).alias("similar_words"))


def similar_words(lines: DataFrame, date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The good rows of :func:`parsed_similar_words` and the rejects."""
    return good_and_rejects(parsed_similar_words(lines, date))


def similar_pairs(similar: DataFrame) -> DataFrame:
    """Distinct ``(word, similar)`` pairs of a similar-word table, items cut at ':' and empty ones skipped."""
    items = strip_scores(F.split(F.col("similar_words"), ",", -1))
    return (
        similar.select("word", F.explode(items).alias("similar"))
        .where((F.col("similar") != "") & (F.col("word") != F.col("similar")))
        .distinct()
    )


# ---------------------------------------------------------------- word relations


def _relation_items(list_col: Column) -> Column:
    return F.split(strip_trailing(list_col, ","), ",", -1)


def parsed_relations(lines: DataFrame, version: str | None = None) -> DataFrame:
    """Relation lines as ``(product_version, category, word, items, reject)``.

    ``items`` are the list's items cut before their first colon, order, repeats
    and empty items kept.
    """
    lst = F.get(F.col("_fields"), 1)
    p = _split(relation_lines(lines, version)).withColumn("_items", _relation_items(lst))
    reason = (
        F.when(F.col("_n") < 2, F.lit("fields"))
        .when(lst.rlike(r"\A,+\z"), F.lit("list"))
        .when(F.exists(F.col("_items"), lambda x: x.rlike(r"\A:+\z")), F.lit("item"))
    )
    word, items = F.get(F.col("_fields"), 0).alias("word"), strip_scores(F.col("_items")).alias("items")
    return _judged(p, "word_relations", reason, "product_version", "category", word, items)


def relation_good_lines(lines: DataFrame, version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The good rows of :func:`parsed_relations` and the rejects."""
    return good_and_rejects(parsed_relations(lines, version))


def lower_rows(good: DataFrame) -> DataFrame:
    """One ``lower`` row per good relation line: the head word and its narrower words."""
    return good.select("product_version", "category", "word", F.lit("lower").alias("relation"), F.array_join("items", ",").alias("word_list"))


def relation_pairs(good: DataFrame) -> DataFrame:
    """``(product_version, category, word, item)`` per non-empty listed item, every occurrence kept."""
    return explode_scored_list(good, ["product_version", "category", "word"], "items")


def upper_rows(good: DataFrame) -> DataFrame:
    """Good relation lines inverted: per listed word, every head word listing it, sorted, repeats kept.

    The only aggregation of the dictionaries.  ``collect_list`` is partially
    aggregated on the map side, so the shuffle carries one list per map task and
    key rather than one row per occurrence.
    """
    heads = group_concat(relation_pairs(good), ["product_version", "category", "item"], "word")
    return heads.select("product_version", "category", F.col("item").alias("word"), F.lit("upper").alias("relation"), "word_list")


def lower_words(lines: DataFrame, version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The narrower-word rows of the relation feed and its rejects."""
    good, rejects = relation_good_lines(lines, version)
    return lower_rows(good), rejects


def upper_words(lines: DataFrame, version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The broader-word rows of the relation feed and its rejects."""
    good, rejects = relation_good_lines(lines, version)
    return upper_rows(good), rejects


def word_relations(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Narrower and broader relations in one table, and the rejects, from :func:`parsed_relations`.

    All three read ``parsed``, so it should be a written table.
    """
    good, rejects = good_and_rejects(parsed)
    return lower_rows(good).unionByName(upper_rows(good)).select(*WORD_RELATION_COLUMNS), rejects


# ---------------------------------------------------------------- SKU words


def sku_words(src_sku_word: DataFrame) -> DataFrame:
    """SKU to product-word-id lists, unparsed; a NULL list becomes ''."""
    return src_sku_word.select(
        "sku_id", F.coalesce(F.col("product_id"), F.lit("")).alias("product_word_ids")
    )


def feed_rejects(
    lines: DataFrame, word_date: str, similar_date: str, relation_version: str
) -> DataFrame:
    """Every rejected line of the three parsers for the given dates, with its reason."""
    _, w = word_ids(lines, word_date)
    _, s = similar_words(lines, similar_date)
    _, r = relation_good_lines(lines, relation_version)
    return w.unionByName(s).unionByName(r)
