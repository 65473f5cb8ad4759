"""Schema conformance: DuckDB SQL, defaults, JSON maps and range checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prodgraph.functions.columns import map_to_json
from prodgraph.plans import params as P

LOAD = P.LOAD_TIME


def test_map_json_escapes_and_sorts(spark):
    df = spark.createDataFrame([({'q"': "x\\y", "a": "手"},)], "m map<string,string>")
    assert df.select(map_to_json(F.col("m"))).collect()[0][0] == '{"a":"手","q\\"":"x\\\\y"}'
