"""Jobs over the topic as a stream reader gets it (``topic_records``).

Records are parsed and projected before anything is shuffled.  An export may
repeat a (topic, partition, offset); jobs whose result would change with
copies remove them after projecting, and jobs whose result cannot change
(maxima, minima, distinct counts) skip that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import high_value, safe_amount, utf8_text
from changelake.operators import history, ingest, monitoring, topic_state
from changelake.operators.reports import with_position
from changelake.schemas import STAGE_COLUMNS
from changelake.sources.tables import read_table, spread
from changelake.sources.topic import distinct_records

TOPIC_TABLE = "topic_records"


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, TOPIC_TABLE))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_envelope(_topic(spark, root))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return ingest.valid_events(_parsed(spark, root))


def _positioned_valid(spark: SparkSession, root: str) -> DataFrame:
    return with_position(_valid(spark, root)).filter(F.col("event_time").isNotNull())


def topic_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Every record once, with the reader's seven columns as stored."""
    return distinct_records(_topic(spark, root))


def decode_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Key and value bytes of every record as UTF-8 text."""
    decoded = ingest.decode_records(_topic(spark, root)).select(
        "topic", "partition", "offset", "key_text", "value_text"
    )
    return distinct_records(decoded).drop("topic")


def parse_envelope_report(spark: SparkSession, root: str) -> DataFrame:
    """Every record's envelope fields, payload size and amount text."""
    payload = F.col("payload")
    parsed = _parsed(spark, root).select(
        "topic",
        "partition",
        "offset",
        "change_id",
        "op",
        "order_id",
        "evt_ts",
        F.when(payload.isNotNull(), F.size(payload)).cast("int").alias("payload_size"),
        F.try_element_at(payload, F.lit("amount")).alias("p_amount"),
    )
    return distinct_records(parsed).drop("topic")


def filter_valid_report(spark: SparkSession, root: str) -> DataFrame:
    """Records whose envelope passes validation."""
    valid = _valid(spark, root).select("topic", "partition", "offset", "change_id", "op", "order_id")
    return distinct_records(valid).drop("topic")


def parse_amount_report(spark: SparkSession, root: str) -> DataFrame:
    """Amount text and value of every valid record."""
    payload = F.col("payload")
    valid = _valid(spark, root).select(
        "topic",
        "partition",
        "offset",
        F.try_element_at(payload, F.lit("amount")).alias("amount_text"),
        safe_amount(payload).alias("amount"),
    )
    return distinct_records(valid).drop("topic")


def flag_high_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Amount and high-value flag of every valid record."""
    amount = safe_amount(F.col("payload"))
    valid = _valid(spark, root).select(
        "topic", "partition", "offset", amount.alias("amount"), high_value(amount).alias("is_high_value")
    )
    return distinct_records(valid).drop("topic")


def enrich_events_report(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Valid records enriched to the seven stage columns, without writing them.

    Amounts are read before copies are removed, so no map crosses the shuffle.
    """
    amount = safe_amount(F.col("payload"))
    valid = _valid(spark, root).select(
        "topic",
        "partition",
        "offset",
        "change_id",
        "op",
        "order_id",
        amount.alias("amount"),
        high_value(amount).alias("is_high_value"),
        "evt_ts",
    )
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return distinct_records(valid).withColumn("processed_at", stamp).select(*STAGE_COLUMNS)


def rejected_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Every record that fails validation, with its first failing reason."""
    rejected = ingest.rejected_events(_parsed(spark, root)).select(
        "topic", "partition", "offset", "reason", utf8_text(F.col("value")).alias("value_text")
    )
    return distinct_records(rejected).drop("topic")


def ingest_with_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every record once with its outcome: 'staged' or the reason it is quarantined."""
    outcomes = ingest.with_outcome(_parsed(spark, root)).select("topic", "partition", "offset", "outcome", "change_id")
    return distinct_records(outcomes).drop("topic")


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(spark, root).select(
        "topic", "partition", "offset", "timestamp", ingest.reject_reason().isNotNull().alias("rejected")
    )
    return distinct_records(parsed)


def malformed_rate_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of records rejected by validation against the 0.1% target."""
    return monitoring.malformed_rate(_outcomes(spark, root))


def malformed_rate_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected share per hour of topic time."""
    return monitoring.malformed_rate_hourly(_outcomes(spark, root))


def raw_op_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid change ids per op code."""
    return topic_state.raw_op_counts(_valid(spark, root))


def dedupe_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of every valid change id."""
    return topic_state.dedupe_changes(_valid(spark, root)).drop("timestamp")


def topic_redeliveries_report(spark: SparkSession, root: str) -> DataFrame:
    """Changes delivered more than once.

    Values are compared by their SHA-256 digest, so 32 bytes per record cross
    the shuffle instead of the whole value.
    """
    valid = _valid(spark, root).select(
        "topic", "partition", "offset", "change_id", "timestamp", topic_state.value_digest(F.col("value")).alias("value")
    )
    return topic_state.redeliveries(distinct_records(valid))


def payload_extra_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Payload keys beyond the known five."""
    extra = topic_state.extra_keys(F.col("payload"))
    carrying = (
        _valid(spark, root)
        .select("topic", "partition", "offset", "timestamp", extra.alias("extra_keys"))
        .filter(F.size("extra_keys") > 0)
    )
    return topic_state.extra_payload_keys(distinct_records(carrying))


def _positioned_records(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    rows = _positioned_valid(spark, root).select("topic", "partition", "offset", "timestamp", "event_time", *cols)
    return distinct_records(rows)


def capture_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution of event-to-topic latency."""
    return monitoring.capture_latency(_positioned_records(spark, root))


def lag_alert_windows_report(spark: SparkSession, root: str) -> DataFrame:
    """Minutes with records lagging more than 5 seconds."""
    return monitoring.lag_alert_windows(_positioned_records(spark, root))


def throughput_per_minute_report(spark: SparkSession, root: str) -> DataFrame:
    """Records per minute and per second."""
    records = distinct_records(_topic(spark, root).select("topic", "partition", "offset", "timestamp"))
    return monitoring.throughput_per_minute(records)


def late_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid records that reached the topic more than 10 minutes after their event time."""
    return monitoring.late_events(_positioned_records(spark, root, "change_id", "order_id"))


def order_sequence_violations_report(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived after a later-positioned record of the same order."""
    rows = _positioned_valid(spark, root).select("topic", "partition", "offset", "order_id", "change_id", "evt_ts")
    return history.sequence_violations(distinct_records(rows))


def current_order_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Each order's document rebuilt from its latest valid change."""
    return topic_state.current_documents(_positioned_valid(spark, root))


def current_status_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per current status."""
    return topic_state.status_counts(topic_state.current_documents(_positioned_valid(spark, root)))


def status_transitions_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive status pairs of each order's changes on the topic."""
    return topic_state.status_transitions(_positioned_valid(spark, root))


def currency_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Live orders and current amounts per currency."""
    return topic_state.currency_totals(topic_state.current_documents(_positioned_valid(spark, root)))
