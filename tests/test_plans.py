"""Physical plans: filters reach the scan, columns are pruned, builders stay shuffle-free."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from prodgraph.plans import analytics_jobs as aj
from prodgraph.plans import dictionary_jobs as dj
from prodgraph.plans import graph_jobs as gj


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _nodes(plan: str, name: str) -> int:
    """Operators of one kind in the numbered details of a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


@pytest.mark.parametrize(
    "job",
    [gj.vertex_sku, gj.vertex_entity, gj.vertex_concept, gj.edge_entity_concept, gj.edge_concept_entity_scored,
     gj.sku_concepts, gj.graph_edges, gj.graph_vertices],
)
def test_builders_push_the_date_filter_and_do_not_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-12-20)]" in plan
    assert _nodes(plan, "Exchange") == 0
    assert "Python" not in plan
    # A leading * marks operators compiled by whole-stage code generation.
    assert "* Project" in plan and "* Filter" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(gj.edge_sku_entity(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "entity_id" in schema and "item_sku_id" in schema and "entity:" not in schema.replace("entity_id", "")


def test_feed_filter_is_pushed(spark, sf001):
    plan = _plan(dj.d.parsed_word_ids(dj.feed_lines(spark, sf001), dj.DT))
    assert "StringStartsWith(path,wordfeed/2026-12-20/word2id/)" in plan
    assert _nodes(plan, "Exchange") == 0


def test_upper_words_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = _plan(dj.upper_words(spark, sf001))
    assert _nodes(plan, "ObjectHashAggregate") + _nodes(plan, "SortAggregate") + _nodes(plan, "HashAggregate") == 2
    assert _nodes(plan, "Exchange") == 1


@pytest.mark.parametrize("job", [aj.vertex_degrees, aj.edge_family_summary])
def test_edge_analytics_build_only_what_they_need(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "algorithm" not in plan and "to_json" not in plan and "{}" not in plan


def test_edge_families_shuffle_each_link_once(spark, sf001):
    plan = _plan(aj.edge_family_summary(spark, sf001))
    assert _nodes(plan, "Exchange") == 2
    # The rows of a link are mirrored behind the first exchange.
    assert re.search(r"\(\d+\) Exchange.*\(\d+\) Generate", plan, re.S)
