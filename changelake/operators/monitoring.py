"""Pipeline health measured from the topic: latency, lag, rejects, throughput.

All are aggregations with partial (map-side) combination, grouped by time
windows computed from epoch microseconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.operators.ordering import prior_value, time_bucket
from changelake.operators.quantiles import exact_percentiles
from changelake.operators.reports import with_position
from changelake.schemas import OP_CODES

# Capture-lag alert level, in seconds (strictly above counts as lagging).
LAG_ALERT_SECONDS = 5.0
# Target share of rejected records.
MALFORMED_TARGET = 0.001
# Load target the throughput report is compared against, events per second.
THROUGHPUT_TARGET_PER_SECOND = 1000.0
# Default lateness beyond which a record counts as late.
DEFAULT_LATE_DELAY_SECONDS = 600.0


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed [m, m + seconds) window holding ``ts``, on the epoch grid."""
    micros = F.unix_micros(ts)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def capture_latency(records: DataFrame) -> DataFrame:
    """Exact distribution of topic timestamp minus event time over positioned records.

    One row, with 0 records and NULLs when no record qualifies.
    """
    lat = records.select(F.lit(0).alias("g"), seconds_between(F.col("timestamp"), F.col("event_time")).alias("latency"))
    stats = exact_percentiles(lat, "g", "latency", [0.5, 0.95, 0.99, 1.0])
    one_row = records.sparkSession.range(1).select(F.lit(0).alias("g"))
    return one_row.join(stats, "g", "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("records"),
        F.col("p0").alias("p50"),
        F.col("p1").alias("p95"),
        F.col("p2").alias("p99"),
        F.col("p3").alias("max_sec"),
    )


def lag_alert_windows(records: DataFrame, threshold: float = LAG_ALERT_SECONDS) -> DataFrame:
    """Per UTC minute of topic time, records, lagging records and the worst lag; lagging minutes only."""
    lat = records.select(
        window_start(F.col("timestamp"), 60).alias("window_start"),
        seconds_between(F.col("timestamp"), F.col("event_time")).alias("latency"),
    )
    per_minute = lat.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("latency") > F.lit(threshold)).alias("lagging"),
        F.max("latency").alias("max_lag_sec"),
    )
    return per_minute.filter(F.col("lagging") > 0).select(
        "window_start", "records", F.col("lagging").cast("bigint").alias("lagging"), "max_lag_sec"
    )


def malformed_rate(outcomes: DataFrame) -> DataFrame:
    """Share of records failing validation, and whether it is under the target."""
    totals = outcomes.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("rejected")).alias("rejected_records"),
    )
    rate = F.try_divide(F.col("rejected_records").cast("double"), F.col("total_records").cast("double"))
    return totals.select(
        F.col("total_records").cast("bigint"),
        F.col("rejected_records").cast("bigint"),
        rate.alias("rejected_rate"),
        (rate < F.lit(MALFORMED_TARGET)).alias("within_target"),
    )


def malformed_rate_hourly(outcomes: DataFrame) -> DataFrame:
    """Per UTC hour of topic time: records, rejected, their share and whether it misses the target."""
    hourly = outcomes.groupBy(window_start(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("rejected")).alias("rejected"),
    )
    rate = F.col("rejected").cast("double") / F.col("records").cast("double")
    return hourly.select(
        "hour_start",
        F.col("records").cast("bigint"),
        F.col("rejected").cast("bigint"),
        rate.alias("rejected_rate"),
        (rate >= F.lit(MALFORMED_TARGET)).alias("above_target"),
    )


def throughput_per_minute(records: DataFrame) -> DataFrame:
    """Records written per UTC minute and the implied rate per second."""
    per_minute = records.groupBy(window_start(F.col("timestamp"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return per_minute.select(
        "minute_start", F.col("records").cast("bigint"), (F.col("records") / F.lit(60.0)).alias("per_second")
    )


def late_events(records: DataFrame, delay_seconds: float = DEFAULT_LATE_DELAY_SECONDS) -> DataFrame:
    """Positioned records that reached the topic more than ``delay_seconds`` after their event time."""
    lateness = seconds_between(F.col("timestamp"), F.col("event_time"))
    return (
        records.withColumn("lateness_sec", lateness)
        .filter(F.col("lateness_sec") > F.lit(delay_seconds))
        .select("partition", "offset", "change_id", "order_id", "lateness_sec")
    )


#: Expectations on warehouse rows, in the order they are reported, and the share of rows that may fail one.
CHECKS = ["op", "order_id", "amount", "event_time", "time_order", "history"]
FAILED_TARGET = 0.001


def failed_checks(df: DataFrame) -> DataFrame:
    """Warehouse rows with ``failed``: the names of all ``CHECKS`` that each one fails.

    ``history`` finds lost changes: by position, an order's first row, and the one after a
    delete, must be an insert, and no other may be.  Rows without a position or an order take
    no part in it.  An order's previous row is found in two levels, so a busy order is spread
    over many tasks.
    """
    rows, named = with_position(df), ~F.col("order_id").isin("", "None")
    in_order = F.col("event_time").isNotNull() & named
    before = prior_value(
        rows.where(in_order),
        keys=["order_id"],
        order=[F.col("event_time"), F.col("seq"), F.col("change_id")],
        bucket=time_bucket(F.col("event_time")),
        value=F.coalesce("op", F.lit("")),
        name="before",
    )
    starts = F.coalesce(F.col("before") == "D", F.lit(True))
    judged = before.withColumn("history", starts != F.coalesce(F.col("op") == "I", F.lit(False))).drop("before")
    others = rows.where(~F.coalesce(in_order, F.lit(False))).withColumn("history", F.lit(False))
    tests = {
        "op": ~F.coalesce(F.col("op").isin(OP_CODES), F.lit(False)),
        "order_id": ~F.coalesce(named, F.lit(False)),
        "amount": ~F.coalesce(F.abs("amount") < F.lit(float("inf")), F.lit(False)),
        "event_time": F.col("event_time").isNull(),
        "time_order": F.coalesce(F.col("event_time") > F.col("processed_at"), F.lit(False)) | F.coalesce(F.col("processed_at") > F.col("loaded_at"), F.lit(False)),
        "history": F.col("history"),
    }
    failed = F.array_compact(F.array(*(F.when(tests[name], F.lit(name)) for name in CHECKS)))
    return judged.unionByName(others).select(*df.columns, failed.alias("failed"))


def check_summary(failing: DataFrame, rows: int) -> DataFrame:
    """Per check how many of a table's ``rows`` fail it, their share, and whether that is within ``FAILED_TARGET``."""
    counts = failing.select(F.explode("failed").alias("check_name")).groupBy("check_name").agg(F.count("*").alias("failed"))
    names = failing.sparkSession.createDataFrame([(name,) for name in CHECKS], "check_name string")
    share = F.try_divide("failed", "rows")
    found = names.join(counts, "check_name", "left").select("check_name", F.lit(rows).cast("bigint").alias("rows"), F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))
    return found.select("*", share.alias("failed_rate"), (share < FAILED_TARGET).alias("within_target"))
