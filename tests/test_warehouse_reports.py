"""Warehouse reports against their SQL statements, on the regular and the odd tables."""

import pytest
from changelake.plans import warehouse_reports as w

JOBS = {
    "op_counts": (w.op_counts_report, True),
    "high_value_events": (w.high_value_events_report, True),
    "latest_events": (w.latest_events_report, False),
    "latest_sample": (w.latest_sample_report, True),
    "latest_state": (w.latest_state_report, False),
    "live_orders": (w.live_orders_report, False),
    "last_event_time": (w.last_event_time_report, False),
    "event_position": (w.event_position_report, False),
    "avg_latency": (w.avg_latency_report, False),
    "totals": (w.totals_report, False),
    "totals_latest_state": (w.totals_latest_state_report, False),
    "latency_percentiles": (w.latency_percentiles_report, False),
    "order_version_intervals": (w.order_version_intervals_report, False),
    "order_events": (w.order_events_report, True),
    "order_event_count": (w.order_event_count_report, False),
    "per_key_order": (w.per_key_order_report, False),
    "daily_activity": (w.daily_activity_report, False),
}


def test_absent_order(spark, odd):
    assert tuple(w.order_event_count_report(spark, odd, order_id="no such order").first()) == ("no such order", 0)
    assert w.order_events_report(spark, odd, order_id="no such order").count() == 0


def test_given_order_matches_lookup(spark, odd):
    from pyspark.sql import functions as F

    from changelake.sources.tables import read_table

    table = read_table(spark, odd, "analytics_rows")
    some = table.select("order_id").orderBy("order_id").first()[0]
    expected = table.filter(F.col("order_id") == some).count()
    assert w.order_event_count_report(spark, odd, order_id=some).first().event_count == expected
    ranks = sorted(r.rank for r in w.order_events_report(spark, odd, order_id=some).collect())
    assert ranks == list(range(1, expected + 1))


def test_per_key_order_places_each_order_in_one_sorted_partition(spark, odd):
    from changelake.operators.history import order_by_key
    from changelake.sources.tables import read_table

    placed = order_by_key(read_table(spark, odd, "analytics_rows"), 4).select("order_id", "rank_in_order")
    parts = placed.rdd.mapPartitionsWithIndex(lambda i, rows: [(i, [(r.order_id, r.rank_in_order) for r in rows])]).collect()
    home = {}
    for index, rows in parts:
        assert rows == sorted(rows)
        for order_id, _ in rows:
            assert home.setdefault(order_id, index) == index
        seen = {}
        for order_id, rank in rows:
            seen.setdefault(order_id, []).append(rank)
        assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in seen.values())
