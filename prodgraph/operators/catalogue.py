"""What the catalogue's consumers read: a graph without loose ends, SKU documents, taxonomy coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodgraph.functions.columns import join_objects
from prodgraph.operators.analytics import sku_concept_scores, sku_words_resolved, top_k
from prodgraph.operators.graph import vertex_sku
from prodgraph.operators.traversal import reachability
from prodgraph.schemas import EDGE_COLUMNS, VERTEX_COLUMNS
from prodgraph.session import staged

# ---------------------------------------------------------------- clean graph


def distinct_vertices(vertices: DataFrame) -> DataFrame:
    """One vertex per id: of several rows the greatest by display, bags and type, in code-point order."""
    rest = [c for c in VERTEX_COLUMNS if c != "id"]
    order = ["display", "is_attr", "ss_attr", "type"]
    best = F.max(F.struct(*order, *(c for c in rest if c not in order))).alias("best")
    return vertices.groupBy("id").agg(best).select("id", "best.*").select(*VERTEX_COLUMNS)


def checked_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges without repeats, each with its greatest weight, plus ``missing``: which ends are no vertex.

    ``missing`` is ``v1``, ``v2``, ``both`` or NULL.  Repeats go before the joins, so a
    very common end carries only its different edges.  ``vertices`` has unique ids.
    """
    once = edges.groupBy(*(c for c in EDGE_COLUMNS if c != "w")).agg(F.max("w").alias("w"))
    for end in ("v1", "v2"):
        once = once.join(vertices.select(F.col("id").alias(end), F.lit(True).alias(f"has_{end}")), end, "left")
    lacks = [F.col(f"has_{end}").isNull() for end in ("v1", "v2")]
    missing = F.when(lacks[0] & lacks[1], "both").when(lacks[0], "v1").when(lacks[1], "v2")
    return once.select(*EDGE_COLUMNS, missing.alias("missing"))


# ---------------------------------------------------------------- SKU documents


def sku_documents(
    sku_attribute: DataFrame, sku_entity: DataFrame, concept_weight: DataFrame, sku_words: DataFrame, word_ids: DataFrame, concepts: int = 5
) -> DataFrame:
    """One search document per SKU: ``item_sku_id, name, properties, entities, concepts, words``.

    ``name`` and ``properties`` (numbers and texts in one JSON object, the text NULL
    without any) come from the greatest of the SKU's vertex rows.  ``entities`` and
    ``words`` are in code-point order, the heaviest ``concepts`` first.

    Every part is reduced on its own and given the SKU's key; one aggregation then puts
    the documents together instead of a join for each part.  A SKU's heaviest concepts
    are among the heaviest of its entities, so each entity hands down no more than these.
    """
    vertex = vertex_sku(sku_attribute.select("*", F.col("item_sku_id").alias("_sku")), "_sku")
    heaviest = top_k(concept_weight, "entity", "concept", "weight", concepts)
    top = top_k(sku_concept_scores(sku_entity, heaviest), "item_sku_id", "concept", "weight", concepts)
    found = sku_words_resolved(sku_words, word_ids).where("word IS NOT NULL")
    number = F.col("sku_id").try_cast("long")  # only a plain decimal is the SKU's own id
    own = found.where(number.cast("string") == F.col("sku_id")).select(number.alias("item_sku_id"), "word").distinct()

    kinds = {
        "vertex": vertex.select(F.col("_sku").alias("item_sku_id"), F.struct("display", "is_attr", "ss_attr").alias("vertex")),
        "entity": sku_entity.select("item_sku_id", F.col("entity_id").alias("entity")).distinct(),
        "concept": top.select("item_sku_id", F.struct("rank", "concept").alias("concept")),
        "word": own,
    }
    types = {name: rows.schema[name].dataType for name, rows in kinds.items()}

    def part(name: str) -> DataFrame:
        return kinds[name].select("item_sku_id", *(F.col(c) if c == name else F.lit(None).cast(t).alias(c) for c, t in types.items()))

    parts = part("vertex").unionByName(part("entity")).unionByName(part("concept")).unionByName(part("word"))
    documents = parts.groupBy("item_sku_id").agg(
        F.max("vertex").alias("vertex"), *(F.sort_array(F.collect_list(c)).alias(c) for c in ("entity", "concept", "word"))
    )
    return documents.where("vertex IS NOT NULL").select(
        "item_sku_id",
        F.col("vertex.display").alias("name"),
        join_objects("vertex.is_attr", "vertex.ss_attr").alias("properties"),
        F.col("entity").alias("entities"),
        F.col("concept.concept").alias("concepts"),
        F.col("word").alias("words"),
    )


# ---------------------------------------------------------------- taxonomy coverage


def subtree_coverage(concepts: DataFrame, links: DataFrame, concept_weight: DataFrame, sku_entity: DataFrame) -> DataFrame:
    """Distinct entities and SKUs at or below each concept: ``concept_id, own_entities, entities, skus``.

    ``concepts`` (``concept_id``) adds concepts without links or entities.  ``links``
    (``son``, ``father``) may hold cycles and several fathers.

    Entities with the same concepts, and SKUs with the same entities, are counted
    first.  Each different set of concepts then goes up the taxonomy once, as a set, so
    what is reached on several ways counts once, and only counts by concept are shuffled.
    """
    above = reachability(links, "son", "father").select(F.col("start").alias("concept"), F.col("end").alias("ancestor"))
    owned = staged(concept_weight.select("entity", "concept").distinct(), "entity-concepts")
    nodes = (
        concepts.select(F.col("concept_id").alias("concept"))
        .unionByName(links.select(F.col("son").alias("concept")))
        .unionByName(links.select(F.col("father").alias("concept")))
        .unionByName(owned.select("concept"))
    ).distinct()
    covers = above.unionByName(nodes.select("concept", F.col("concept").alias("ancestor"))).groupBy("concept").agg(F.collect_set("ancestor").alias("up"))

    def united(lists: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))

    sets = owned.groupBy("entity").agg(F.array_sort(F.collect_list("concept")).alias("concepts"))
    groups = sku_entity.groupBy("item_sku_id").agg(F.array_sort(F.collect_set("entity_id")).alias("entities")).groupBy("entities").agg(F.count("*").alias("skus"))
    reached = groups.select("entities", "skus", F.explode("entities").alias("entity")).join(sets, "entity").groupBy("entities", "skus").agg(united("concepts").alias("concepts"))
    none = F.lit(0).cast("long")
    counted = sets.select("concepts", F.lit(1).cast("long").alias("entities"), none.alias("skus")).unionByName(reached.select("concepts", none.alias("entities"), "skus"))
    counted = counted.groupBy("concepts").agg(F.sum("entities").alias("entities"), F.sum("skus").alias("skus"))
    risen = counted.select("*", F.explode("concepts").alias("concept")).join(covers, "concept").groupBy("concepts", "entities", "skus").agg(united("up").alias("up"))
    totals = risen.select(F.explode("up").alias("concept"), "entities", "skus", none.alias("own_entities"))
    own = owned.groupBy("concept").agg(none.alias("entities"), none.alias("skus"), F.count("*").alias("own_entities"))
    empty = nodes.select("concept", *(none.alias(c) for c in ("entities", "skus", "own_entities")))
    sums = totals.unionByName(own).unionByName(empty).groupBy("concept").agg(*(F.sum(c).alias(c) for c in ("own_entities", "entities", "skus")))
    return sums.withColumnRenamed("concept", "concept_id")
