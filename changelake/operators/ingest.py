"""Ingest: topic records to validated, enriched stage rows.

All steps are narrow (no shuffle) and use native expressions only, so one
micro-batch of the ingest stream runs as a single stage with no Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions import high_value, only_object, safe_amount, utf8_text
from changelake.functions.amounts import HIGH_VALUE_THRESHOLD
from changelake.schemas import ENVELOPE, ENVELOPE_WIRE, OP_CODES, STAGE_COLUMNS

# Reasons a record fails validation, in the order they are tested.
REJECT_REASONS = ["malformed_json", "missing_change_id", "missing_order_id", "missing_op", "invalid_op"]


def decode_records(df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: key and value bytes as UTF-8 text."""
    return df.withColumn("key_text", utf8_text(F.col("key"))).withColumn("value_text", utf8_text(F.col("value")))


def parse_envelope(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse each record's value into the five envelope fields, flattened.

    Tolerant: a value that is not a JSON object (NULL, empty, cut off, array,
    scalar, undecodable bytes) gives NULL fields and never an error; unknown
    fields are ignored; the payload is an open text map.  A payload of the wrong
    type is NULL while the other fields are kept.  Adds ``malformed`` (BOOLEAN).

    The value is parsed once, with the payload as raw text; only the payload's own
    text is parsed again, into the map.  The parse sits under a generator
    (``inline``), so later filters and projections on several fields never copy it.
    """
    value = F.col(value_col)
    expanded = df.select("*", F.inline(only_object(utf8_text(value), F.xxhash64(value), ENVELOPE_WIRE, "_env")))
    env = F.col("_env")
    raw_payload = env.getField("payload")
    payload = F.when(raw_payload.startswith("{"), F.from_json(raw_payload, ENVELOPE["payload"].dataType))
    return expanded.select(
        *[F.col(c) for c in df.columns],
        env.isNull().alias("malformed"),
        *[env.getField(c).alias(c) for c in ["change_id", "op", "order_id"]],
        payload.alias("payload"),
        env.getField("evt_ts").alias("evt_ts"),
    )


def valid_condition() -> Column:
    """The validity rule: change id, order id and op present, op exactly I/U/R/D."""
    return (
        F.col("change_id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("op").isNotNull()
        & F.col("op").isin(OP_CODES)
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """Keep envelopes that pass the validity rule; payload and evt_ts may be NULL."""
    return parsed.filter(valid_condition())


def reject_reason() -> Column:
    """The first failing reason of a parsed record, NULL when it is valid."""
    return (
        F.when(F.col("malformed"), F.lit("malformed_json"))
        .when(F.col("change_id").isNull(), F.lit("missing_change_id"))
        .when(F.col("order_id").isNull(), F.lit("missing_order_id"))
        .when(F.col("op").isNull(), F.lit("missing_op"))
        .when(~F.col("op").isin(OP_CODES), F.lit("invalid_op"))
    )


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Add ``outcome``: 'staged' for a valid record, else its first failing reason."""
    return parsed.withColumn("outcome", F.coalesce(reject_reason(), F.lit("staged")))


def rejected_events(parsed: DataFrame) -> DataFrame:
    """Records that fail validation, each with ``reason``; the complement of valid_events."""
    return parsed.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def enrich(
    valid: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Add amount, high-value flag and processing time; keep the seven stage columns."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return (
        valid.withColumn("amount", safe_amount(F.col("payload")))
        .withColumn("is_high_value", high_value(F.col("amount"), threshold))
        .withColumn("processed_at", stamp)
        .select(*STAGE_COLUMNS)
    )
