"""Reports on the warehouse table ``analytics_rows``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import adhoc, history, monitoring, reports
from changelake.sources.tables import read_table
from changelake.sources.tiered_table import read_tiers, settle_tiers
from changelake.workspace import new_work_dir

WAREHOUSE_TABLE = "analytics_rows"


def _warehouse(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WAREHOUSE_TABLE)


def op_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Events per operation code, ordered by code."""
    return reports.op_counts(_warehouse(spark, root))


def high_value_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Every high-value event, newest first."""
    return reports.high_value_events(_warehouse(spark, root))


def latest_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Each order's events at its latest position, ties and deletes kept."""
    return reports.latest_events(_warehouse(spark, root))


def latest_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten latest events in order id, change id order."""
    return reports.latest_sample(_warehouse(spark, root), 10)


def latest_state_report(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one row per order from its latest change."""
    return reports.latest_state(_warehouse(spark, root))


def live_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest state without orders whose latest change is a delete."""
    return reports.live_orders(_warehouse(spark, root))


def last_event_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Each order's latest event position."""
    return reports.last_positions(_warehouse(spark, root))


def event_position_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row's parsed event position."""
    return reports.with_position(_warehouse(spark, root)).select("change_id", "evt_ts", "event_time", "seq")


def avg_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Average event-to-load seconds."""
    return reports.avg_latency(_warehouse(spark, root))


def totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Event count, distinct orders, amount sum."""
    return reports.totals(_warehouse(spark, root))


def totals_latest_state_report(spark: SparkSession, root: str) -> DataFrame:
    """Totals over each order's current state."""
    return reports.totals(reports.latest_state(_warehouse(spark, root)))


def approx_unique_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct orders."""
    return reports.approx_unique_orders(_warehouse(spark, root))


def latency_percentiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency percentiles."""
    return reports.latency_percentiles(_warehouse(spark, root))


def approx_latency_percentiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles."""
    return reports.approx_latency_percentiles(_warehouse(spark, root))


def busiest_order(df: DataFrame) -> str | None:
    """The order with the most events (ties to the least id): one value to the driver."""
    row = df.groupBy("order_id").count().orderBy(F.desc("count"), "order_id").select("order_id").first()
    return None if row is None else row[0]


def order_event_count_report(spark: SparkSession, root: str, order_id: str | None = None) -> DataFrame:
    """Events of one order; by default the busiest one."""
    df = _warehouse(spark, root)
    return reports.order_event_count(df, order_id if order_id is not None else busiest_order(df))


def order_events_report(spark: SparkSession, root: str, order_id: str | None = None) -> DataFrame:
    """One order's events in event order; by default the busiest one."""
    df = _warehouse(spark, root)
    return reports.order_events(df, order_id if order_id is not None else busiest_order(df))


def order_version_intervals_report(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each order's versions."""
    return history.version_intervals(_warehouse(spark, root))


def per_key_order_report(spark: SparkSession, root: str, partitions: int = 10) -> DataFrame:
    """Rows placed by order into ``partitions`` partitions and ranked within each order."""
    return history.order_by_key(_warehouse(spark, root), partitions).select("order_id", "change_id", "rank_in_order")


def warehouse_sql_report(spark: SparkSession, root: str, statement: str = adhoc.OP_COUNTS_STATEMENT) -> DataFrame:
    """An ad-hoc SQL statement over the warehouse registered as ``orders_analytics``."""
    return adhoc.warehouse_sql(_warehouse(spark, root), statement)


def daily_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Changes, orders, deletes, high-value changes and amount per UTC day."""
    return reports.daily_activity(_warehouse(spark, root))


def warehouse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many warehouse rows fail each expectation; failing rows are kept once each, with all their reasons."""
    table, kept = _warehouse(spark, root), f"{new_work_dir(spark, 'quality')}/failing"
    monitoring.failed_checks(table).where(F.size("failed") > 0).write.parquet(kept)
    return monitoring.check_summary(spark.read.parquet(kept), table.count())


def tier_warehouse_report(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The warehouse in hot, warm and cold storage: settled as of a week before ``now``, then again at ``now``.

    ``now`` is the greatest event time by default.
    """
    path, table = new_work_dir(spark, "tiers"), _warehouse(spark, root)
    now = now or reports.with_position(table).agg(F.max("event_time").alias("m")).first().m
    settle_tiers(spark, path, table, now and now - dt.timedelta(days=7))
    settle_tiers(spark, path, now=now)
    return read_tiers(spark, path)
