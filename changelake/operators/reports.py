"""Reports over the warehouse table (one row per change).

Current state is derived at query time from the change rows.  Per-order
"latest" reports use aggregations, which combine partially before the shuffle,
so an order with a large share of all changes is reduced on every task first
instead of being sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.positions import add_position
from changelake.operators.quantiles import exact_percentiles
from changelake.operators.ordering import DEFAULT_BUCKET_SECONDS, number_rows, time_then_id_bucket

LATEST_COLUMNS = ["order_id", "change_id", "op", "amount", "processed_at"]


def with_position(df: DataFrame, evt_ts: str = "evt_ts") -> DataFrame:
    """Add ``event_time`` and ``seq`` parsed from the event-time text."""
    return add_position(df, evt_ts)


def positioned(df: DataFrame) -> DataFrame:
    """Rows with a usable event position only.

    The NULL test on the text reaches the Parquet scan; the parsed test runs
    right after it.
    """
    return with_position(df.filter(F.col("evt_ts").isNotNull())).filter(F.col("event_time").isNotNull())


def op_counts(df: DataFrame) -> DataFrame:
    """Events per operation code, ordered by code (exact, case-sensitive)."""
    return df.groupBy("op").agg(F.count(F.lit(1)).alias("count")).orderBy("op")


def high_value_events(df: DataFrame) -> DataFrame:
    """Every high-value event, newest position first, NULL positions last, then change id."""
    return (
        with_position(df)
        .filter(F.col("is_high_value"))
        .orderBy(
            F.col("event_time").desc_nulls_last(),
            F.col("seq").desc_nulls_last(),
            F.col("change_id").asc(),
        )
        .select("change_id", "order_id", "amount", "op", "evt_ts")
    )


def last_positions(df: DataFrame) -> DataFrame:
    """Each order's greatest event position (orders with only NULL positions are absent)."""
    latest = positioned(df).groupBy("order_id").agg(F.max(F.struct("event_time", "seq")).alias("p"))
    return latest.select("order_id", "p.event_time", "p.seq")


def latest_events(df: DataFrame) -> DataFrame:
    """Every row at its order's greatest position: ties and deletes are kept.

    A semi join on (order_id, event_time, seq): the join key includes the
    position, so a busy order's rows spread over all tasks.
    """
    rows = positioned(df)
    return rows.join(last_positions(df), ["order_id", "event_time", "seq"], "left_semi").select(*LATEST_COLUMNS)


def latest_sample(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` latest events by order id, then change id (a top-n report).

    Every order with a position has a latest event, so the ``n`` smallest ids of such
    orders hold them all.  Only the rows of these orders are read again.
    """
    ids = positioned(df.filter(F.col("order_id").isNotNull())).select("order_id").distinct().orderBy("order_id").limit(n)
    first = [row.order_id for row in ids.collect()]
    return latest_events(df.filter(F.col("order_id").isin(first))).orderBy("order_id", "change_id").limit(n)


def latest_state(df: DataFrame, drop_deleted: bool = False) -> DataFrame:
    """Exactly one row per order: its greatest position, ties to the greater change id.

    An aggregation of ``max(struct(position, change_id, row))``; partial
    aggregation keeps a hot order from landing whole on one task.
    """
    rest = [c for c in df.columns if c not in ("order_id",)]
    best = (
        positioned(df)
        .groupBy("order_id")
        .agg(F.max(F.struct("event_time", "seq", "change_id", *[c for c in rest if c != "change_id"])).alias("w"))
        .select("order_id", "w.*")
    )
    if drop_deleted:
        best = best.filter(F.col("op") != F.lit("D"))
    return best.select(*LATEST_COLUMNS)


def live_orders(df: DataFrame) -> DataFrame:
    """Latest state of orders whose latest change is not a delete."""
    return latest_state(df, drop_deleted=True)


def totals(df: DataFrame) -> DataFrame:
    """Row count, exact distinct orders and the NULL-safe amount sum, in one aggregation."""
    return df.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
    )


def approx_unique_orders(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders; one shuffle-free partial sketch per task."""
    return df.agg(F.approx_count_distinct("order_id", rsd).cast("bigint").alias("unique_orders"))


def latency_seconds(later: str, df_time: str = "event_time"):
    """Seconds from event time to a later timestamp column, microsecond precision."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(df_time))) / F.lit(1_000_000.0)


def avg_latency(df: DataFrame) -> DataFrame:
    """Mean seconds from event time to load, rounded half away from zero to 2 places.

    The sum runs on exact decimal microseconds so it neither overflows nor
    depends on the order rows are added in.
    """
    micros = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("event_time"))).cast("decimal(20,0)")
    return positioned(df).agg(
        F.round(F.avg(micros) / F.lit(1_000_000), 2).cast("double").alias("avg_latency_sec")
    )


LATENCY_MEASURES = [("processed", "processed_at"), ("loaded", "loaded_at")]


def _latency_long(df: DataFrame) -> DataFrame:
    """One row per event and measure, from one scan."""
    measures = [F.struct(F.lit(name).alias("measure"), latency_seconds(col).alias("latency")) for name, col in LATENCY_MEASURES]
    return positioned(df).select(F.inline(F.array(*measures)))


def latency_percentiles(df: DataFrame) -> DataFrame:
    """Exact p50/p95/p99 of event-to-processed and event-to-loaded latency (interpolated)."""
    stats = exact_percentiles(_latency_long(df), "measure", "latency", [0.5, 0.95, 0.99]).select(
        "measure", F.col("n").alias("rows"), F.array("p0", "p1", "p2").alias("p")
    )
    return _with_measures(stats, df)


def approx_latency_percentiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 with a mergeable quantile sketch (rank error 1/accuracy)."""
    stats = _latency_long(df).groupBy("measure").agg(
        F.count("latency").alias("rows"),
        F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return _with_measures(stats, df)


def _with_measures(stats: DataFrame, df: DataFrame) -> DataFrame:
    """Both measures always appear; with no qualifying row they carry NULLs and 0 rows."""
    spark = df.sparkSession
    names = spark.createDataFrame([(m,) for m, _ in LATENCY_MEASURES], "measure string")
    return names.join(stats, "measure", "left").select(
        "measure",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p95"),
        F.col("p")[2].cast("double").alias("p99"),
    )


def order_event_count(df: DataFrame, order_id: str) -> DataFrame:
    """Number of events of one order (0 when absent), compared exactly."""
    return (
        df.filter(F.col("order_id") == F.lit(order_id))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(F.lit(order_id).alias("order_id"), "event_count")
    )


def order_events(df: DataFrame, order_id: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One order's events numbered by position, ties by change id, NULL positions last.

    The numbering runs in two levels over minute buckets (rows without a
    position over change-id prefixes), so even the busiest order is spread
    over many tasks.
    """
    rows = with_position(df.filter(F.col("order_id") == F.lit(order_id)))
    ranked = number_rows(
        rows,
        keys=[],
        order=[F.col("event_time"), F.col("seq"), F.col("change_id")],
        bucket=time_then_id_bucket(F.col("event_time"), F.col("change_id"), bucket_seconds),
        name="rank",
    )
    return ranked.select("change_id", "rank", "op", "amount", "evt_ts", "loaded_at")


def daily_activity(df: DataFrame) -> DataFrame:
    """Per UTC day of event time: changes, distinct orders, deletes, high-value changes and amount.

    Rows without an event position are left out.  Days are cut on the epoch
    grid, so the result does not depend on the session time zone.
    """
    day = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_time")) / F.lit(86400)) * F.lit(86400))
    return (
        positioned(df)
        .groupBy(day.alias("day_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("changes"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.count_if(F.col("op") == F.lit("D")).cast("bigint").alias("deletes"),
            F.count_if(F.col("is_high_value")).cast("bigint").alias("high_value"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        )
    )
