"""Licence scan: names the licence family of each paragraph that states one.

A logistic regression over word n-grams learns the families from their usual
notices, and an unknown class from paragraphs of the corpus.  Its few weights
ship with the plan, so scoring takes Spark's own expressions alone.  The classifier
decides; its prediction counts once the paragraph also shares enough words with a
notice of that family, or states a short name of it.
"""

from __future__ import annotations

import functools
import itertools
import math
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
RESERVED = "proprietary"
MAX_UNKNOWN = 4_000
LEAST_PROBABILITY = 0.5
LEAST_SIMILARITY = 0.6
LEAST_PART = 4  # letters of an anchor that is sought inside words too

# Usual notices of each licence family; digits stand for any number.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "This project is released under the Apache License 2.0",
        "Apache License Version 2.0, January 2004",
        "You may not use this file except in compliance with the License",
    ],
    "bsd": [
        "Licensed under the BSD License",
        "Released under the 3-clause BSD license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GPL version 2 or later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "mit": [
        "Released under the MIT License",
        "This project is licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    "proprietary": ["All rights reserved", "Copyright 2020 the authors. All rights reserved", "Unauthorized copying of this file is strictly prohibited"],
}

# Short names that state a licence without a sentence around them.
NAMES = {
    "apache": ["Apache License"],
    "bsd": ["BSD License", "BSD 3-Clause"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL License", "GPL version 3", "GPL v3", "GPLv3", "GPL-3.0"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "proprietary": ["Proprietary License"],
}

# What follows "License:" and "SPDX-License-Identifier:".
IDENTIFIERS = {
    "apache": "Apache-2.0",
    "bsd": "BSD",
    "cc-by": "CC-BY-4.0",
    "cc-by-nc": "CC-BY-NC-4.0",
    "cc-by-sa": "CC-BY-SA-4.0",
    "gpl": "GPL-3.0",
    "mit": "MIT",
    "mpl": "MPL-2.0",
    "proprietary": "Proprietary",
}

# Other licences whose names hold one of the above.
OTHERS = [
    "CC BY-ND 4.0",
    "Creative Commons Attribution-NoDerivatives",
    "GNU Lesser General Public License",
    "GNU Library General Public License",
    "GNU Affero General Public License",
]

# How a notice is denied.
DENIALS = ["not licensed under", "not released under", "not covered by", "no longer under"]


def words(text: Column) -> Column:
    """Lower-cased words without digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def ngrams(tokens: Column) -> Column:
    """Single words and pairs of neighbours, each once."""
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(tokens, F.filter(pairs, lambda p: F.contains(p, F.lit(" ")))))


def paragraphs(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` without ``text``, one row for each non-empty ``line`` and its number from 0."""
    rest = [f"`{c}`" for c in docs.columns if c != text]
    lines = docs.select(*rest, F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("paragraph", "line"))
    return lines.where(F.trim("line") != "")


def short_forms(family: str) -> list[str]:
    """Short texts that state a licence of ``family``."""
    return [*NAMES[family], f"License: {IDENTIFIERS[family]}", f"SPDX-License-Identifier: {IDENTIFIERS[family]}"]


def phrase(text: str) -> str:
    """The words of ``text`` between blanks."""
    return f" {' '.join(re.findall('[a-z]+', text.lower()))} "


def spoken(tokens: Column) -> Column:
    """The words between blanks, without the names of other licences."""
    text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
    return functools.reduce(lambda t, other: F.replace(t, F.lit(phrase(other)), F.lit(" ")), OTHERS, text)


def states(text: Column, family: str) -> Column:
    """Whether the ``spoken`` text holds a short name of ``family``, its words in a row.

    An SPDX line may join several identifiers, so there the family's may stand anywhere.
    """
    holds = lambda name: F.contains(text, F.lit(phrase(name)))
    *names, _ = short_forms(family)
    return functools.reduce(Column.__or__, map(holds, names), holds("SPDX-License-Identifier") & holds(IDENTIFIERS[family]))


def anchors() -> list[str]:
    """Words of which a paragraph holds at least one if it is similar enough to any notice or states a short name.

    A paragraph may lack so many of a notice's words and no more, so it can't lack
    one word more than that.  Long words are taken, as few other texts hold them.
    """
    chosen = {max(re.findall("[a-z]+", name.lower()), key=len) for name in itertools.chain(*map(short_forms, NAMES))}
    for notice in itertools.chain(*NOTICES.values()):
        distinct = sorted(set(re.findall("[a-z]+", notice.lower())), key=lambda w: (-len(w), w))
        chosen.update(distinct[: len(distinct) - math.ceil(LEAST_SIMILARITY * len(distinct)) + 1])
    return sorted(w for w in chosen if not any(other in w for other in chosen - {w} if len(other) >= LEAST_PART))


def computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with more columns, each worked out once for a row however often it is used later."""
    for name, column in columns.items():
        rows = rows.select("*", F.explode(F.array(column)).alias(name))
    return rows


def mentioning(rows: DataFrame, text: str) -> DataFrame:
    """The rows whose ``text`` holds any of the anchors, short ones as whole words."""
    holds = lambda w: F.contains(F.col("lowered"), F.lit(w))
    whole = lambda w: holds(w) & F.col("lowered").rlike(rf"(?<!\p{{L}}){w}(?!\p{{L}})")
    found = functools.reduce(Column.__or__, (holds(w) if len(w) >= LEAST_PART else whole(w) for w in sorted(anchors(), key=len, reverse=True)))
    return computed(rows, lowered=F.lower(text)).where(found).drop("lowered")


def usual_lines(docs: DataFrame, text: str) -> DataFrame:
    """``(hash, line)`` of the ``MAX_UNKNOWN`` different paragraphs with the lowest hashes.

    An estimate of how many there are tells which hashes are low enough, so that
    only a few paragraphs have to be freed of repeats.
    """
    lines = paragraphs(docs.select(F.col(f"`{text}`").alias("text")), "text").select(F.xxhash64("line").alias("hash"), "line")
    count = lines.agg(F.approx_count_distinct("hash")).first()[0]
    highest = min(2**63 - 1, 2 * MAX_UNKNOWN * 2**64 // max(count, 1) - 2**63)
    return lines.where(F.col("hash") <= highest).dropDuplicates(["hash"]).orderBy("hash").limit(MAX_UNKNOWN)


def train(docs: DataFrame, text: str = "text") -> tuple[dict[str, list[float]], list[float], list[str], float]:
    """``(weights by n-gram, biases, families, least probability)``.

    The unknown class comes from the ``usual_lines`` of ``docs``, without those that
    hold a long word of any notice or state a short name, and from the names of other
    licences.
    Half of them set the least probability: above what any of these reaches for a
    family.
    """
    spark = docs.sparkSession
    families = [*sorted(NOTICES), UNKNOWN]
    texts = {f: [*notices, *short_forms(f)] for f, notices in NOTICES.items()}
    denied = [f"This file is {denial} the {name}" for denial in DENIALS for f in NAMES for name in NAMES[f]]
    others = [form for other in OTHERS for form in (other, f"Licensed under the {other}", f"under the terms of the {other}")]
    texts[UNKNOWN] = [*others, *denied]
    notices = [(float(families.index(f)), n, True, 20.0) for f in texts for n in texts[f]]
    legal = {w for n in itertools.chain(*NOTICES.values()) for w in n.lower().replace(",", "").split() if len(w) > 6}
    lowest = usual_lines(docs, text).select("line", (F.col("hash") % 2 == 0).alias("fit"))
    tokens = computed(lowest, words=words(F.col("line")))
    named = functools.reduce(Column.__or__, (states(F.col("spoken"), f) for f in NAMES))
    sample = computed(tokens, spoken=spoken(F.col("words"))).where(~F.arrays_overlap("words", F.array(*map(F.lit, sorted(legal)))) & ~named)
    known = spark.createDataFrame(notices, "label double, line string, fit boolean, weight double")
    rows = known.unionByName(sample.select(F.lit(float(len(families) - 1)).alias("label"), "line", "fit", F.lit(1.0).alias("weight")))
    rows = rows.select("label", "fit", "weight", ngrams(words(F.col("line"))).alias("ngrams")).coalesce(1).cache()
    vocabulary = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True, vocabSize=1 << 16).fit(known.select(ngrams(words(F.col("line"))).alias("ngrams")))
    model = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-4, elasticNetParam=0.5, maxIter=40).fit(
        vocabulary.transform(rows.where("fit"))
    )
    matrix = model.coefficientMatrix.toArray()
    biases = [0.0] * len(families)
    biases[: len(model.interceptVector)] = model.interceptVector.toArray().tolist()
    weights = {}
    for word, column in zip(vocabulary.vocabulary, matrix.T):
        if abs(column).max() > 1e-3:
            weights[word] = [*column.tolist(), *[0.0] * (len(families) - len(column))]
    held_out = rows.where("NOT fit").select(F.array_max(F.slice(probabilities(F.col("ngrams"), weights, biases), 1, len(families) - 1)).alias("p"))
    highest = held_out.agg(F.max("p")).first()[0] or 0.0
    rows.unpersist()
    return weights, biases, families, max(LEAST_PROBABILITY, min(highest, 0.9))


def probabilities(grams: Column, weights: dict[str, list[float]], biases: list[float]) -> Column:
    """The probability of each class."""
    vector = lambda numbers: f"array({', '.join(f'double({x!r})' for x in numbers)})"
    table = F.expr(f"map({', '.join(f'{gram!r}, {vector(x)}' for gram, x in weights.items())})")
    found = F.filter(F.transform(grams, lambda g: F.element_at(table, g)), F.isnotnull)
    add = lambda done, x: F.zip_with(done, x, lambda a, b: a + b)
    odds = F.transform(F.aggregate(found, F.expr(vector(biases)), add), F.exp)
    return F.aggregate(odds, F.lit(0.0), lambda a, b: a + b, lambda total: F.transform(odds, lambda o: o / total))


def licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """The licence notices in ``docs``: its other columns, ``paragraph``, ``family``, ``probability``, ``similarity``.

    One row for each paragraph (line, numbered from 0) that states a known
    licence; of several, the likeliest.  ``similarity`` is the share of a notice's
    words, of the best notice of the family, that the paragraph holds, and 1 for a
    short name.  Rights reserved above another licence in the same text don't count,
    as that licence grants them.  Null and empty texts give no rows; repeated rows are
    reported one by one.  Columns of ``docs`` with the names above are replaced.
    """
    weights, biases, families, least = train(docs, text)
    kept = [f"`{c}`" for c in docs.columns if c not in (text, "paragraph", "family", "probability", "similarity")]
    rest = F.struct(F.monotonically_increasing_id().alias("_number"), F.struct(*kept, F.lit(0).alias("_")).alias("columns"))
    renamed = docs.select(rest.alias("rest"), F.col(f"`{text}`").alias("text"))
    lines = computed(mentioning(paragraphs(renamed, "text"), "line"), words=words(F.col("line")))
    share = lambda notice: F.size(F.array_intersect("words", words(F.lit(notice)))) / F.size(F.array_distinct(words(F.lit(notice))))
    known = families[:-1]
    named = computed(lines, spoken=spoken(F.col("words")), named=F.array(*(states(F.col("spoken"), f) for f in known)))
    similar = computed(named, shares=F.array(*(F.when(F.get("named", F.lit(i)), 1.0).otherwise(F.array_max(F.array(*map(share, NOTICES[f])))) for i, f in enumerate(known))))
    similar = similar.where(F.array_max("shares") >= LEAST_SIMILARITY)
    scored = computed(similar, p=probabilities(ngrams(F.col("words")), weights, biases))
    # Several names on a line share the probability, so together they have to outweigh the unknown class.
    total = 1 - F.element_at("p", -1)
    counts = lambda p, i: (F.get("shares", i) >= LEAST_SIMILARITY) & (F.when(F.get("named", i), total).otherwise(p) > least)
    counted = computed(scored, counted=F.transform(F.slice("p", 1, len(known)), lambda p, i: F.when(counts(p, i), p)))
    best = counted.withColumn("probability", F.array_max("counted")).where("probability IS NOT NULL")
    place = F.array_position("counted", F.col("probability")).cast("int")
    stated = best.select("rest.*", "paragraph", F.element_at(F.array(*map(F.lit, known)), place).alias("family"), "probability", F.element_at("shares", place).alias("similarity"), F.element_at("named", place).alias("_named"))
    granted = F.max(F.col("family") != RESERVED).over(Window.partitionBy("_number"))
    found = stated.withColumn("_granted", granted).where((F.col("family") != RESERVED) | F.col("_named") | ~F.col("_granted"))
    return found.select(*(F.col("columns").getField(c.strip("`")).alias(c.strip("`")) for c in kept), "paragraph", "family", "probability", "similarity")
