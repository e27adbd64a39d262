"""Jobs that run the streaming pipeline steps over the tables under a root folder.

Each job drains its input with the available-now trigger into a fresh folder
under the session's checkpoint folder and returns a batch read of what its
sink holds, which is what a downstream reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import capture, ingest
from changelake.operators.collection import is_snapshot, restored_documents
from changelake.operators.ordering import number_rows
from changelake.schemas import STAGE
from changelake.sources.changes import read_changes
from changelake.sources.tables import stream_path, table_path
from changelake.sources.topic import read_topic, write_topic
from changelake.streaming import AVAILABLE_NOW, end_to_end, live
from changelake.streaming.dedupe import dedupe_stream, read_first_deliveries, start_first_deliveries
from changelake.streaming.capture import (
    DEFAULT_PARTITIONS,
    publishable,
    read_change_stream,
    read_published,
    start_capture,
)
from changelake.streaming.ingest import distinct_stream_records, quarantine_rows, run_ingest, write_stage
from changelake.workspace import new_work_dir

TOPIC_TABLE = "topic_records"
CHANGES_TABLE = "change_docs"


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, stream_path(root, TOPIC_TABLE), streaming=True)


def _change_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_change_stream(spark, stream_path(root, CHANGES_TABLE))


def _drained(rows: DataFrame, name: str) -> DataFrame:
    """Append a stream to a fresh Parquet folder and return what the folder holds."""
    spark = rows.sparkSession
    work = new_work_dir(spark, name)
    write_stage(rows, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{work}/out")


def topic_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Subscribe to the topic from its start; every record once, as stored."""
    return _drained(distinct_stream_records(_topic_stream(spark, root)), "topic")


def change_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Read exported change documents as a stream; every line as a typed change row."""
    changes = read_changes(spark, stream_path(root, CHANGES_TABLE), streaming=True, fmt="parquet")
    columns = ["malformed", "token", "operation_type", "document_id", "cluster_t", "cluster_i", "document_state"]
    return _drained(changes.select(*columns), "changes")


def dedupe_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of every valid change id, without the time it arrived."""
    return first_deliveries_report(spark, root).drop("timestamp")


def first_deliveries_report(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of every valid change id, from state kept in the stream's checkpoint.

    However late a copy arrives, it is recognised; a first delivery that is read after
    one of its copies takes that copy's place.
    """
    work = new_work_dir(spark, "first-deliveries")
    valid = ingest.valid_events(ingest.parse_envelope(_topic_stream(spark, root)))
    start_first_deliveries(valid, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    return read_first_deliveries(spark, f"{work}/changes")


def rejected_events_report(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table after the topic ran through it."""
    rejected = _drained(quarantine_rows(_topic_stream(spark, root)), "quarantine")
    return rejected.select("partition", "offset", "reason", "value_text")


def ingest_with_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest with a quarantine; say for every record which of the two holds it.

    The stage keeps no record positions, so staged records are found by their change ids.
    """
    work = new_work_dir(spark, "ingest")
    run_ingest(spark, _topic_stream(spark, root), f"{work}/stage", f"{work}/checkpoint", quarantine_path=f"{work}/quarantine")
    columns = ["topic", "partition", "offset", "outcome", "change_id"]
    valid = ingest.valid_events(ingest.parse_envelope(read_topic(spark, table_path(root, TOPIC_TABLE))))
    stage = spark.read.schema(STAGE).parquet(f"{work}/stage")
    staged = valid.withColumn("outcome", F.lit("staged")).select(*columns).distinct().join(stage, "change_id", "left_semi")
    quarantined = ingest.parse_envelope(spark.read.parquet(f"{work}/quarantine")).withColumn("outcome", F.col("reason"))
    return staged.select(*columns).unionByName(quarantined.select(*columns)).drop("topic")


def ingest_to_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest stream over the topic; return the stage it wrote."""
    work = new_work_dir(spark, "ingest")
    run_ingest(spark, _topic_stream(spark, root), f"{work}/stage", f"{work}/checkpoint")
    return spark.read.schema(STAGE).parquet(f"{work}/stage")


def stage_sink_report(spark: SparkSession, root: str) -> DataFrame:
    """A directory read of the stage after the ingest stream: committed files only."""
    work = new_work_dir(spark, "stage")
    run_ingest(spark, _topic_stream(spark, root), f"{work}/stage", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/stage")


def op_counts_stream_report(spark: SparkSession, root: str) -> DataFrame:
    """Final state of the running op counts over the topic stream."""
    work = new_work_dir(spark, "op-counts")
    live.start_op_counts(_topic_stream(spark, root), f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return live.read_op_counts(spark, f"{work}/counts")


def high_value_stream_report(spark: SparkSession, root: str) -> DataFrame:
    """Everything the high-value stream emitted over the topic."""
    work = new_work_dir(spark, "high-value")
    live.start_high_value(_topic_stream(spark, root), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out")


def current_documents_stream_report(spark: SparkSession, root: str) -> DataFrame:
    """Each order's current document as the live view holds it after the topic stream."""
    work = new_work_dir(spark, "current-documents")
    live.start_current_documents(_topic_stream(spark, root), f"{work}/docs", f"{work}/checkpoint").awaitTermination()
    docs = live.read_current_documents(spark, f"{work}/docs")
    return docs.select(
        "order_id", "change_id", "op", "p_order_id", "p_user_id", "p_status", "p_currency", "amount", "is_deleted"
    )


def published_envelopes(published: DataFrame) -> DataFrame:
    """Key and envelope fields of published records, payload fields as columns."""
    parsed = ingest.parse_envelope(published)
    payload = F.col("payload")
    return parsed.select(
        F.col("key").cast("string").alias("msg_key"),
        "change_id",
        "op",
        "order_id",
        *[F.try_element_at(payload, F.lit(k)).alias(f"p_{k}") for k in ["order_id", "user_id", "status", "amount", "currency"]],
        "evt_ts",
    )


def capture_to_topic_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the capture stream over the change documents; return what it published."""
    work = new_work_dir(spark, "capture")
    start_capture(_change_stream(spark, root), f"{work}/checkpoint", topic_path=f"{work}/topic", trigger=AVAILABLE_NOW).awaitTermination()
    return published_envelopes(read_published(spark, f"{work}/topic"))


def topic_publish_report(spark: SparkSession, root: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Publish every envelope to a record folder; number each key's records in publish order."""
    work = new_work_dir(spark, "publish")
    docs = spark.read.parquet(table_path(root, CHANGES_TABLE))
    write_topic(publishable(docs, 0, partitions, capture.DEFAULT_TOPIC), f"{work}/topic")
    published = read_published(spark, f"{work}/topic")
    parsed = ingest.parse_envelope(published).select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("change_id").alias("value_change_id"),
        F.col("op").alias("value_op"),
        "partition",
        "offset",
    )
    numbered = number_rows(
        parsed,
        keys=["msg_key"],
        order=[F.col("offset")],
        bucket=F.shiftright(F.col("offset"), 16),
        name="key_seq",
    )
    return numbered.select("msg_key", "value_change_id", "value_op", "key_seq")


def end_to_end_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Change documents through capture, ingest and load; return the warehouse."""
    layout = end_to_end.Layout(new_work_dir(spark, "end-to-end"))
    return end_to_end.run_once(spark, _change_stream(spark, root), layout)


#: When capture starts in ``initial_snapshot_report``.
CAPTURE_START = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def initial_snapshot_report(spark: SparkSession, root: str, start: dt.datetime = CAPTURE_START) -> DataFrame:
    """The warehouse of a capture that starts on a collection in use: its documents first, then every later change."""
    layout = end_to_end.Layout(new_work_dir(spark, "snapshot"))
    held = restored_documents(capture.change_rows(spark.read.parquet(table_path(root, CHANGES_TABLE))), start)
    table = end_to_end.run_once(spark, _change_stream(spark, root), layout, held, start)
    return table.select("change_id", is_snapshot(F.col("change_id")).alias("from_snapshot"), "op", "order_id", "amount", "is_high_value", "evt_ts")


def watermark_dedupe_report(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    """Valid topic changes deduplicated by change id within an event-time watermark."""
    # Repeated records carry the same change id, so the change-level
    # deduplication also removes them; a stream may hold only one watermark.
    valid = ingest.valid_events(ingest.parse_envelope(_topic_stream(spark, root)))
    return _drained(dedupe_stream(valid, delay).select("change_id", "op", "order_id", "evt_ts"), "watermark-dedupe")
