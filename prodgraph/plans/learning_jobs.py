"""Learning jobs over one date's snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodgraph.operators import learning as M
from prodgraph.plans.params import DT
from prodgraph.sources.snapshots import scan_snapshot


def main_product_classifier(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Predicted main product names of the held-out SKUs (trimmed id ending in 0)."""
    return M.main_product_classifier(scan_snapshot(spark, root, "sku_concept", dt))


def entity_concept_link_prediction(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Suggested missing entity-to-concept links, from concepts common in the entity's categories."""
    return M.suggest_entity_concepts(
        scan_snapshot(spark, root, "sku_entity", dt),
        scan_snapshot(spark, root, "sku_attribute", dt),
        scan_snapshot(spark, root, "concept_weight", dt),
    )
