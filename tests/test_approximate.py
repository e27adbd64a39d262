"""Approximate reports stay within their stated error of the exact ones."""

import pytest
from pyspark.sql import functions as F

from changelake.operators.reports import _latency_long
from changelake.plans import warehouse_reports as w
from changelake.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_unique_orders_within_five_percent(spark, folder):
    root = f"{data_root()}/{folder}"
    approx = w.approx_unique_orders_report(spark, root).first().unique_orders
    exact = w.totals_report(spark, root).first().unique_orders
    assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_one_percent_of_rank(spark, folder):
    root = f"{data_root()}/{folder}"
    values = {
        m: sorted(r.latency for r in _latency_long(read_table(spark, root, "analytics_rows")).filter(F.col("measure") == m).collect())
        for m in ["processed", "loaded"]
    }
    for row in w.approx_latency_percentiles_report(spark, root).collect():
        vs = values[row.measure]
        n = len(vs)
        assert row.rows == n
        for p, q in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert q in vs
            assert sum(v <= q for v in vs) >= (p - 0.01) * n
            assert sum(v >= q for v in vs) >= (1 - p - 0.01) * n
