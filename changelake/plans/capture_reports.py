"""Jobs over exported change-stream documents (``change_docs``) and capture positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import capture
from changelake.operators.collection import restored_documents
from changelake.operators.document_schemas import schema_versions
from changelake.sources.tables import read_table, spread
from changelake.workspace import new_work_dir

CHANGES_TABLE = "change_docs"
RESUME_TABLE = "capture_resume"
PAYLOAD_COLUMNS = ["p_order_id", "p_user_id", "p_status", "p_amount", "p_currency"]


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return capture.change_rows(spread(read_table(spark, root, CHANGES_TABLE)))


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return capture.to_envelope(_changes(spark, root))


def change_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Every line as a typed change row."""
    return _changes(spark, root).select(
        "malformed", "token", "operation_type", "document_id", "cluster_t", "cluster_i", "document_state"
    )


def normalize_op_report(spark: SparkSession, root: str) -> DataFrame:
    """Operation names of well-formed lines and their one-letter codes."""
    return _envelopes(spark, root).select("operation_type", "op")


def build_envelope_report(spark: SparkSession, root: str) -> DataFrame:
    """Change id, op, order id and event-time text of every well-formed line."""
    return _envelopes(spark, root).select("change_id", "op", "order_id", "evt_ts")


def payload_defaults_report(spark: SparkSession, root: str) -> DataFrame:
    """The five forwarded payload fields of every well-formed line."""
    return _envelopes(spark, root).select("change_id", *PAYLOAD_COLUMNS)


def encode_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Keyed records of every envelope, read back as text."""
    records = capture.encode_records(_envelopes(spark, root))
    return records.select(F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("value_text"))


def change_op_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Changes per raw operation type, with null-document updates."""
    return capture.op_mix(_changes(spark, root))


def resume_after_report(spark: SparkSession, root: str) -> DataFrame:
    """For each capture consumer, the changes after its saved position."""
    replayed = capture.changes_after(_envelopes(spark, root), read_table(spark, root, RESUME_TABLE))
    return replayed.select("consumer", "change_id", "op", "order_id", "evt_ts")


def consumer_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Pending changes and seconds behind per capture consumer."""
    return capture.consumer_lag(_envelopes(spark, root), read_table(spark, root, RESUME_TABLE))


#: The moment ``restore_orders_report`` goes back to.
RESTORED_MOMENT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def restore_orders_report(spark: SparkSession, root: str, moment: dt.datetime = RESTORED_MOMENT) -> DataFrame:
    """The order collection as it was at a moment; its documents are written as JSON lines, ready for import."""
    work = new_work_dir(spark, "restored")
    restored_documents(_changes(spark, root), moment).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    rows.select("document").write.text(f"{work}/documents")
    return rows


def order_schema_versions_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the registry of all structures that the order documents have had; return what it holds."""
    registry = new_work_dir(spark, "schema-registry")
    schema_versions(_changes(spark, root)).write.parquet(registry)
    return spark.read.parquet(registry)
