"""Exact percentiles from bucket counts agree with Spark's in-memory exact percentile.

The values are made up for the tests: one group holds most rows and many
values repeat.
"""

import random

import pytest
from pyspark.sql import functions as F

from changelake.operators.quantiles import exact_percentiles

FRACTIONS = [0.0, 0.01, 0.5, 0.95, 0.99, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(11)
    rows = [("big", float(rng.randint(0, 300)) / 7) for _ in range(4000)]
    rows += [("small", rng.random()) for _ in range(37)] + [("one", 5.0)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("width", [0.1, 1.0, 1000.0])
def test_matches_in_memory_percentile(spark, values, width, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        check_against_in_memory(values, exact_percentiles(values, "g", "v", FRACTIONS, width))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def check_against_in_memory(values, result):
    got = {r.g: (r.n, [r[f"p{i}"] for i in range(len(FRACTIONS))]) for r in result.collect()}
    want = {
        r.g: (r.n, r.p)
        for r in values.groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", FRACTIONS).alias("p")).collect()
    }
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert got[g][1] == pytest.approx(want[g][1], rel=1e-12, abs=1e-12)


def test_latencies_without_rows(spark):
    from changelake.operators import monitoring

    none = spark.createDataFrame([], "timestamp timestamp, event_time timestamp")
    assert [tuple(r) for r in monitoring.capture_latency(none).collect()] == [(0, None, None, None, None)]
