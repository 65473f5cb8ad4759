"""prodgraph: Spark jobs that build a product knowledge graph and product-word dictionaries.

The library turns dated warehouse snapshots and tab-separated text feeds into

* graph tables (typed vertices, weighted edges, SKU attribute tables) with JSON
  attribute bags,
* product-word dictionaries (word ids, similar words, SKU word lists, and the
  narrower / broader word relation),

conforms frames to declared target schemas, and publishes them as partitioned,
sorted, dated snapshots (or appends them over JDBC) with incremental loading
and retention.  Everything is expressed with DataFrame operations so Catalyst
plans the scans, pushes the filters and prunes the columns.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
