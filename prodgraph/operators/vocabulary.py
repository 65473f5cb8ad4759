"""Product words in SKU names: tagging names with dictionary words, finding new words, tying words to concepts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodgraph.operators.analytics import sku_concept_scores, usable_weights
from prodgraph.session import staged

LONGEST_PHRASE = 4  # tokens
COMMON_PAIRS = 1_000_000  # SKUs times concepts of an entity that is too common to list them


def ascii_lower(text: Column | str) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


# ---------------------------------------------------------------- tagging


def name_parts(names: DataFrame, heads: DataFrame) -> DataFrame:
    """Parts of each ``name`` that can be a dictionary word: the other columns and ``part``.

    ``heads`` has the ``lengths`` of the words that begin with each character, ``head``.
    Every part of such a length is listed that cuts no run of ASCII letters and digits.
    Names are in lower case.
    """
    rest = [c for c in names.columns if c != "name"]
    # A word consists of whole runs and of single characters between them.
    pieces = F.regexp_extract_all("name", F.lit("[0-9a-z]+|[^0-9a-z]"), 0)
    starts = names.where("name != ''").select(*rest, pieces.alias("pieces")).select("*", F.posexplode("pieces").alias("at", "piece"))
    starts = starts.withColumn("head", F.substring("piece", 1, 1)).join(F.broadcast(heads), "head")
    # One character more than the longest word shows whether a run goes on behind it.
    most = F.array_max("lengths") + 1
    tail = F.substring(F.array_join(F.slice("pieces", F.col("at") + 1, most), ""), F.lit(1), most)
    ends = starts.select(*rest, "lengths", tail.alias("tail")).select(*rest, "tail", F.explode("lengths").alias("n"))
    ends = ends.where((F.col("n") <= F.length("tail")) & ~F.substring("tail", F.col("n"), F.lit(2)).rlike("^[0-9a-z]{2}"))
    return ends.select(*rest, F.substring("tail", F.lit(1), F.col("n")).alias("part"))


def tag_names(sku_attribute: DataFrame, word_ids: DataFrame) -> DataFrame:
    """The ids of all dictionary words in each SKU's names: ``sku_id, product_word_ids``.

    Words that differ in the case of A to Z alone are one, with the least id.  Where a
    word begins or ends with an ASCII letter or digit, the name must not go on with
    another there.  Overlapping words count.  Ids are comma-joined in ascending order;
    a SKU without words keeps its row, with ''.

    Names meet the dictionary in a plain equality join over their parts, so both can
    grow; only the word lengths for each first character are handed to every task.
    Words are written first, so that Spark knows their size and sends a dictionary
    that fits to the names, whose parts then stay where they are.
    """
    spark = sku_attribute.sparkSession
    words = word_ids.where("product_word != ''").groupBy(ascii_lower("product_word").alias("part")).agg(F.min("id").alias("id"))
    words = staged(words, "words")
    names = sku_attribute.select("item_sku_id", ascii_lower("sku_name").alias("name"))
    # A small table of names makes many parts, so its tasks aren't merged by size.
    names = names.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "item_sku_id", "name").distinct()
    heads = words.groupBy(F.substring("part", 1, 1).alias("head")).agg(F.collect_set(F.length("part")).alias("lengths"))
    tags = name_parts(names, heads).join(words, "part").select("item_sku_id", "id")
    every = names.select("item_sku_id", F.lit(None).cast("long").alias("id"))
    found = tags.unionByName(every).groupBy("item_sku_id").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return found.select(F.col("item_sku_id").cast("string").alias("sku_id"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("product_word_ids"))


# ---------------------------------------------------------------- new words


def phrases(tokens: Column, longest: int = LONGEST_PHRASE) -> Column:
    """Each run of one to ``longest`` neighbouring tokens without an empty one, comma-joined, once."""
    starts = F.sequence(F.lit(1), F.size(tokens))

    def runs(n: int) -> Column:
        cut = F.transform(starts, lambda i: F.slice(tokens, i, F.lit(n)))
        return F.transform(F.filter(cut, lambda run: (F.size(run) == n) & ~F.array_contains(run, "")), lambda run: F.array_join(run, ","))

    return F.array_distinct(F.flatten(F.array(*map(runs, range(1, longest + 1)))))


def discover_words(sku_segment: DataFrame, word_ids: DataFrame, min_skus: int = 5, min_cohesion: int = 10) -> DataFrame:
    """Phrases of segmented names that belong together and aren't in the dictionary: ``phrase, skus, cohesion``.

    Cohesion says how many times as many SKUs have the phrase as would if its two parts
    met by chance, for the cut where that is least.  A phrase is known if a dictionary
    word equals it but for spaces and the case of A to Z.

    Rare phrases go before any join: a part occurs at least as often as its phrase.
    """
    segments = sku_segment.where(F.col("sku_segment").rlike("[^,]")).select("sku_id", "sku_segment").distinct()
    found = segments.select("sku_id", F.explode(phrases(F.split("sku_segment", ",", -1))).alias("phrase")).distinct()
    counts = staged(found.groupBy("phrase").agg(F.count("*").alias("skus")).where(F.col("skus") >= min_skus), "phrases")

    tokens = F.split("phrase", ",", -1)
    long = counts.where(F.contains("phrase", F.lit(",")))
    cuts = long.select("phrase", "skus", tokens.alias("tokens"), F.explode(F.sequence(F.lit(1), F.size(tokens) - 1)).alias("cut"))
    halves = cuts.select(
        "phrase",
        "skus",
        F.array_join(F.slice("tokens", F.lit(1), F.col("cut")), ",").alias("left"),
        F.array_join(F.slice("tokens", F.col("cut") + 1, F.size("tokens")), ",").alias("right"),
    )
    for half in ("left", "right"):
        halves = halves.join(counts.select(F.col("phrase").alias(half), F.col("skus").alias(f"{half}_skus")), half)
    exact = lambda c: c.cast("decimal(18,0)")
    total = segments.agg(F.count_distinct("sku_id")).scalar()
    rated = halves.groupBy("phrase", "skus").agg(F.max(exact(F.col("left_skus")) * exact(F.col("right_skus"))).alias("parts"))
    rated = rated.select("phrase", "skus", (exact(F.col("skus")) * exact(total)).alias("together"), "parts")
    bound = rated.where(F.col("together") >= min_cohesion * F.col("parts"))

    plain = lambda text: ascii_lower(F.replace(text, F.lit(" "), F.lit("")))
    known = word_ids.select(plain(F.col("product_word")).alias("plain")).distinct()
    new = bound.withColumn("plain", plain(F.replace("phrase", F.lit(","), F.lit("")))).join(known, "plain", "left_anti")
    return new.select("phrase", "skus", (F.col("together").cast("double") / F.col("parts").cast("double")).alias("cohesion"))


# ---------------------------------------------------------------- words and concepts


def concepts_of_skus(sku_entity: DataFrame, concept_weight: DataFrame, common: int = COMMON_PAIRS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The concepts of ``sku_concept_scores`` without a row for each SKU of a very common entity.

    Returns ``(sku_id, concept)``, ``(sku_id, entity_id)`` and ``(entity_id, concept)``: a
    SKU has the concepts listed for it and all those of its entity in the second table.
    None is given twice.  That table holds the entities that would add ``common`` rows or
    more to the first, one for each SKU.
    """
    links = sku_entity.select("item_sku_id", "entity_id").distinct()
    pairs = usable_weights(concept_weight).select(F.col("entity").alias("entity_id"), "concept").distinct()
    skus, concepts = (rows.groupBy("entity_id").agg(F.count("*").alias(n)) for rows, n in ((links, "skus"), (pairs, "concepts")))
    large = skus.join(concepts, "entity_id").where(F.col("skus") * F.col("concepts") >= common).select("entity_id")
    large = staged(large, "common-entities")
    groups = staged(pairs.join(large, "entity_id", "left_semi").select("entity_id", "concept"), "common-concepts")
    members = links.join(large, "entity_id", "left_semi").groupBy("item_sku_id").agg(F.min("entity_id").alias("entity_id"))
    members = staged(members, "common-skus")
    others = sku_concept_scores(links.join(members, ["item_sku_id", "entity_id"], "left_anti"), concept_weight)
    listed = others.select("item_sku_id", "concept").join(members, "item_sku_id", "left").join(groups, ["entity_id", "concept"], "left_anti")
    sku = F.col("item_sku_id").cast("string").alias("sku_id")
    return staged(listed.select(sku, "concept"), "listed-concepts"), members.select(sku, "entity_id"), groups


def word_concepts(
    sku_words: DataFrame, sku_concepts: DataFrame, k: int = 5, sku_groups: DataFrame | None = None, group_concepts: DataFrame | None = None
) -> DataFrame:
    """The ``k`` concepts whose SKUs overlap most with each word's: ``word, rank, concept, shared, jaccard``.

    ``sku_words`` holds ``(sku_id, word)`` and ``sku_concepts`` ``(sku_id, concept)``.  Ties go
    to the smaller concept; words that share no SKU with a concept give no row.

    ``sku_groups`` and ``group_concepts`` add the concepts of common entities, as
    ``concepts_of_skus`` returns them.  SKUs of such an entity count for all its concepts
    alike.  So of the concepts that the same common entities have, a word needs only the
    ``k`` of fewest SKUs and those that it also reaches in another way.
    """
    spark = sku_words.sparkSession
    groups = spark.createDataFrame([], "entity_id string, concept long") if group_concepts is None else group_concepts
    members = spark.createDataFrame([], "sku_id string, entity_id string") if sku_groups is None else sku_groups
    words = sku_words.where("word IS NOT NULL").select("sku_id", "word").distinct()
    listed = sku_concepts.select("sku_id", "concept").distinct()
    count = F.count("*").alias("n")

    of_word = words.groupBy("word").agg(F.count("*").alias("word_skus"))
    in_groups = groups.join(members.groupBy("entity_id").agg(count), "entity_id").select("concept", "n")
    of_concept = listed.groupBy("concept").agg(count).unionByName(in_groups).groupBy("concept").agg(F.sum("n").alias("concept_skus"))
    of_concept = staged(of_concept, "concept-sizes")

    taken = staged(members.join(words, "sku_id").groupBy("word", "entity_id").agg(count), "common-words")
    owners = groups.groupBy("concept").agg(F.sort_array(F.collect_list("entity_id")).alias("owners")).join(of_concept, "concept")
    place = F.row_number().over(Window.partitionBy("owners").orderBy("concept_skus", "concept"))
    fewest = owners.withColumn("place", place).where(F.col("place") <= k).select("concept", F.explode("owners").alias("entity_id"))
    near = taken.join(fewest, "entity_id").select("word", "concept", F.lit(0).cast("long").alias("n"))
    found = words.join(listed, "sku_id").groupBy("word", "concept").agg(count).unionByName(near)
    found = staged(found.groupBy("word", "concept").agg(F.sum("n").alias("n")), "word-concepts")
    more = found.select("word", "concept").join(groups, "concept").join(taken, ["word", "entity_id"]).select("word", "concept", "n")
    shared = found.unionByName(more).groupBy("word", "concept").agg(F.sum("n").alias("shared"))

    either = F.col("word_skus") + F.col("concept_skus") - F.col("shared")
    alike = shared.join(of_word, "word").join(of_concept, "concept").select("word", "concept", "shared", (F.col("shared") / either).alias("jaccard"))
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("jaccard"), "concept"))
    return alike.select("word", rank.alias("rank"), "concept", "shared", "jaccard").where(F.col("rank") <= k)
