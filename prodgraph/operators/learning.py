"""Learning on the graph's text and links: main-product classification and link suggestions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodgraph.session import staged

# Hashed features of the Naive Bayes model, which takes 8 bytes for each of them and label.
FEATURES = 1 << 15

ROWS_PER_TASK = 500_000  # candidate links that one task sorts or counts


def train_main_product_classifier(train: DataFrame, text: str = "sku_name", label: str = "main_product_name"):
    """Fit a complement Naive Bayes model on word unigrams and bigrams of ``text``.

    Complement Naive Bayes estimates each label from the other labels' term counts,
    which keeps a very common label from absorbing the predictions.

    Training is two distributed aggregations (label indexing and per-label
    feature sums).  Rows to predict need no ``label``: the returned model leaves
    the label indexing out.
    """
    stages = [
        StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip"),
        RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"\s+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=FEATURES),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=1.0, modelType="complement"),
    ]
    model = Pipeline(stages=stages).fit(train)
    to_label = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=model.stages[0].labelsArray[0]
    )
    return PipelineModel(model.stages[1:]), to_label


def predict_main_product(model, to_label, rows: DataFrame, key: str = "item_sku_id") -> DataFrame:
    """``(key, predicted)`` for each row; predictions are labels seen in training."""
    return to_label.transform(model.transform(rows)).select(key, "predicted")


def main_product_classifier(sku_concept: DataFrame) -> DataFrame:
    """Train on SKUs whose trimmed id does not end in 0 and predict the others' main product."""
    rows = sku_concept.where(F.col("sku_name").isNotNull() & F.col("main_product_name").isNotNull())
    held = F.trim(F.col("item_sku_id")).endswith("0")
    model, to_label = train_main_product_classifier(rows.where(~held))
    return predict_main_product(model, to_label, rows.where(held))


def suggest_entity_concepts(
    sku_entity: DataFrame, sku_attribute: DataFrame, concept_weight: DataFrame, k: int = 5
) -> DataFrame:
    """Concepts an entity lacks but that entities of the same product categories carry.

    An entity's categories are the third-level categories of its SKUs.  A
    concept's score for an entity is the best share of entities in one of its
    categories carrying the concept.  Existing links are excluded and the ``k``
    best suggestions per entity are kept (ties to the smaller concept).

    An entity with m links needs only the m + k most carried concepts of each
    category: at most m of them are links, so k new ones are among them.  These
    candidates grow faster than the tables and compress so well that Spark would put
    very many into one task, so they are dealt to tasks by their number.
    """
    entity_cat = (
        sku_entity.select("item_sku_id", "entity_id")
        .join(sku_attribute.select("item_sku_id", F.col("item_third_cate_cd").alias("cid3")), "item_sku_id")
        .where(F.col("cid3").isNotNull())
        .select(F.col("entity_id").alias("entity"), "cid3")
        .distinct()
    )
    links = concept_weight.select("entity", "concept").distinct()
    known = links.groupBy("entity").agg(F.count(F.lit(1)).alias("_m"))
    needed = entity_cat.join(known, "entity", "left").withColumn("_m", F.coalesce("_m", F.lit(0)) + k)
    needed = staged(needed, "entity-categories")
    entity_cat = needed.select("entity", "cid3")
    rows = needed.agg(F.sum("_m")).first()[0] or 0
    parts = max(int(needed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    links = links.repartition(parts, "entity", "concept")
    size = entity_cat.groupBy("cid3").agg(F.count(F.lit(1)).alias("members"))
    support = (
        entity_cat.join(links, "entity")
        .select("cid3", "concept")
        .repartition(parts, "cid3", "concept")
        .groupBy("cid3", "concept")
        .agg(F.count(F.lit(1)).alias("carriers"))
        .join(size, "cid3")
        .withColumn("share", F.col("carriers") / F.col("members"))
    )
    support = support.repartition(parts, "cid3")
    by_support = Window.partitionBy("cid3").orderBy(F.col("share").desc(), F.col("concept").asc())
    ranked = support.select("cid3", "concept", "share", F.row_number().over(by_support).alias("_r"))
    candidates = (
        needed.join(ranked, "cid3")
        .where(F.col("_r") <= F.col("_m"))
        .select("entity", "concept", "share")
        .repartition(parts, "entity", "concept")
        .join(links.withColumn("_known", F.lit(True)), ["entity", "concept"], "left")
        .where("_known IS NULL")  # Spark would move an anti join before the dealing
        .groupBy("entity", "concept")
        .agg(F.max("share").alias("score"))
    )
    best = Window.partitionBy("entity").orderBy(F.col("score").desc(), F.col("concept").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("entity", F.col("rank").cast("int"), "concept", "score")
    )
