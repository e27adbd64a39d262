"""Capture: exported change documents to envelopes and keyed topic records.

A change document (relaxed extended JSON) becomes the five-field envelope:
the resume token, the one-letter op, the document key, the five forwarded
payload fields and the cluster time, all as text.  Everything is a narrow,
native projection; only publishing shuffles, to place each order's records
in one topic partition in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions import only_object, op_code, unwrap_extended, utf8_text
from changelake.operators.ordering import DEFAULT_BUCKET_SECONDS, DEFAULT_ID_PREFIX, NULL_BUCKET, number_rows
from changelake.schemas import CHANGE_DOCUMENT_WIRE, CLUSTER_TIME, DEFAULT_TOPIC, PAYLOAD_DEFAULTS

MISSING = "None"


def change_rows(df: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Typed change rows from document text, with a declared schema.

    Adds ``malformed`` (the line is not a JSON object; every other column is
    then NULL), ``token``, ``operation_type``, ``document_id`` (the document key
    as text, ``$oid`` unwrapped), ``cluster_t``, ``cluster_i``,
    ``document_state`` ('absent', 'null' or 'object'), ``full_document`` (an open text
    map) and ``document_text`` (the same document as JSON text).  Unknown fields are ignored, and a field of another type
    than expected (a text for ``_id``, say) is NULL without costing the others.

    The line is parsed once, with every field as text; only the small nested
    objects and the full document are parsed again, each on its own.  Whether a
    missing document was absent or an explicit null is settled by the line's
    top-level keys, looked up only for lines that mention the field at all.
    """
    raw = F.col(doc_col)
    text = utf8_text(raw)
    doc = F.col("_doc")
    expanded = df.select("*", F.inline(only_object(text, F.xxhash64(raw), CHANGE_DOCUMENT_WIRE, "_doc")))
    raw_document = doc.getField("fullDocument")
    named = F.coalesce(text.contains('"fullDocument"'), F.lit(False))
    explicit = named & F.coalesce(F.array_contains(F.json_object_keys(text), F.lit("fullDocument")), F.lit(False))
    state = (
        F.when(doc.isNull(), F.lit(None).cast("string"))
        .when(raw_document.startswith("{"), F.lit("object"))
        .when(raw_document.isNotNull() | explicit, F.lit("null"))
        .otherwise(F.lit("absent"))
    )
    cluster = F.from_json(doc.getField("clusterTime"), CLUSTER_TIME).getField("$timestamp")
    return expanded.select(
        *[F.col(c) for c in df.columns],
        doc.isNull().alias("malformed"),
        F.get_json_object(doc.getField("_id"), "$._data").alias("token"),
        doc.getField("operationType").alias("operation_type"),
        unwrap_extended(F.get_json_object(doc.getField("documentKey"), "$._id")).alias("document_id"),
        cluster.getField("t").try_cast("bigint").alias("cluster_t"),
        cluster.getField("i").try_cast("bigint").alias("cluster_i"),
        state.alias("document_state"),
        F.when(raw_document.startswith("{"), F.from_json(raw_document, "map<string,string>")).alias("full_document"),
        F.when(raw_document.startswith("{"), raw_document).alias("document_text"),
    )


def envelope_change_id(token: Column) -> Column:
    """The change id as the capture job writes it: the text of the resume-token document."""
    return F.when(token.isNotNull(), F.concat(F.lit("{'_data': '"), token, F.lit("'}"))).otherwise(F.lit(MISSING))


def cluster_time_text(t: Column, i: Column) -> Column:
    """``Timestamp(t, i)``, or 'None' without a cluster time."""
    return F.when(
        t.isNotNull() & i.isNotNull(),
        F.concat(F.lit("Timestamp("), t.cast("string"), F.lit(", "), i.cast("string"), F.lit(")")),
    ).otherwise(F.lit(MISSING))


def lookup_found_nothing() -> Column:
    """An update whose document lookup came back null."""
    return (F.col("document_state") == F.lit("null")) & F.coalesce(F.col("operation_type") == F.lit("update"), F.lit(False))


def payload_field(document: Column, lookup_empty: Column, field: str, default: str) -> Column:
    """One forwarded payload field as text.

    Absent or null document, or absent field: the default.  Explicit null field:
    'None'.  An update whose lookup found nothing: NULL.
    """
    value = F.coalesce(unwrap_extended(F.try_element_at(document, F.lit(field))), F.lit(MISSING))
    present = F.coalesce(F.map_contains_key(document, F.lit(field)), F.lit(False))
    return (
        F.when(lookup_empty, F.lit(None).cast("string"))
        .when(present, value)
        .otherwise(F.lit(default))
    )


def project_payload(
    document: Column, lookup_empty: Column, defaults: dict[str, str] = PAYLOAD_DEFAULTS
) -> list[Column]:
    """The forwarded payload fields as ``p_<field>`` text columns; other fields are dropped."""
    return [payload_field(document, lookup_empty, name, default).alias(f"p_{name}") for name, default in defaults.items()]


def to_envelope(changes: DataFrame) -> DataFrame:
    """Envelope columns for well-formed change rows.

    ``change_id``, ``op``, ``order_id`` and ``evt_ts`` are never NULL (a missing
    part reads 'None'); other operations such as a collection drop become op 'U'
    for order 'None', as the capture step publishes them.  Adds
    ``p_<field>`` for the five payload fields.
    """
    rows = changes.filter(~F.col("malformed"))
    payload = project_payload(F.col("full_document"), lookup_found_nothing())
    return rows.select(
        "*",
        envelope_change_id(F.col("token")).alias("change_id"),
        op_code(F.col("operation_type")).alias("op"),
        F.coalesce(F.col("document_id"), F.lit(MISSING)).alias("order_id"),
        cluster_time_text(F.col("cluster_t"), F.col("cluster_i")).alias("evt_ts"),
        *payload,
    )


def payload_map(envelopes: DataFrame) -> Column:
    """The five payload fields as a text map; NULL for an update whose lookup found nothing."""
    entries = []
    for name in PAYLOAD_DEFAULTS:
        entries += [F.lit(name), F.col(f"p_{name}")]
    return F.when(lookup_found_nothing(), F.lit(None)).otherwise(F.create_map(*entries))


def encode_records(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed records: ``key`` is the order id as UTF-8 bytes (NULL when empty),
    ``value`` the envelope as UTF-8 JSON (a NULL payload is left out)."""
    envelope = F.struct(
        "change_id",
        "op",
        "order_id",
        payload_map(envelopes).alias("payload"),
        "evt_ts",
    )
    return envelopes.select(
        "*",
        F.nullif(F.col("order_id"), F.lit("")).cast("binary").alias("key"),
        F.to_json(envelope).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


#: Order of one key's records on the topic, records without a cluster time last.
PUBLISH_ORDER = ["cluster_t", "cluster_i", "change_id"]


def place_records(records: DataFrame, partitions: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``partition`` and ``offset``: one topic partition per key, offsets in position order.

    Offsets number a topic partition's records without gaps from 0, by
    ``PUBLISH_ORDER`` and then by content.  They follow from the records alone, so
    placing the same records again gives every record the same place, however many
    tasks take part.  The numbering runs in two levels over minutes of cluster time:
    a topic partition, or one busy order in it, is spread over many tasks.
    """
    partition = F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.pmod(F.hash("key"), F.lit(partitions)))
    untimed = F.col("cluster_t").isNull()
    bucket = F.struct(
        F.when(untimed, F.lit(NULL_BUCKET)).otherwise(F.floor(F.col("cluster_t") / F.lit(bucket_seconds))).alias("t"),
        F.when(untimed, F.substring("change_id", 1, DEFAULT_ID_PREFIX)).otherwise(F.lit("")).alias("id"),
    )
    placed = records.withColumn("partition", partition.cast("int"))
    order = [F.col(c) for c in [*PUBLISH_ORDER, "key", "value"]]
    return number_rows(placed, ["partition"], order, bucket, "offset").withColumn("offset", F.col("offset") - 1)


def in_key_order(records: DataFrame) -> DataFrame:
    """All records of a key in one task, in ``PUBLISH_ORDER``: for a broker that keeps the order it receives.

    Keys, not topic partitions, are dealt to tasks, so there may be more tasks than partitions.
    """
    order = [F.col(c).asc_nulls_last() for c in PUBLISH_ORDER]
    return records.repartition("key").sortWithinPartitions("key", *order)


def changes_after(envelopes: DataFrame, positions: DataFrame) -> DataFrame:
    """For each consumer, the changes strictly after its saved (cluster_t, cluster_i).

    ``positions`` has ``consumer``, ``cluster_t`` and ``cluster_i`` (NULL: no
    saved position, every change is replayed).  One row per consumer and
    distinct change id, with its ``cluster_t``: the first delivery after the
    position, so an id that also occurs before it is not missed.  Changes without a
    cluster time are never replayed.
    """
    timed = envelopes.filter(F.col("cluster_t").isNotNull() & F.col("cluster_i").isNotNull())
    saved = positions.select("consumer", F.col("cluster_t").alias("_saved_t"), F.col("cluster_i").alias("_saved_i"))
    after = (
        F.col("_saved_t").isNull()
        | F.col("_saved_i").isNull()
        | (F.col("cluster_t") > F.col("_saved_t"))
        | ((F.col("cluster_t") == F.col("_saved_t")) & (F.col("cluster_i") > F.col("_saved_i")))
    )
    change = F.struct("cluster_t", "cluster_i", "op", "order_id", "evt_ts")
    first = timed.join(saved, after, "inner").groupBy("consumer", "change_id").agg(F.min(change).alias("c"))
    return first.select("consumer", "change_id", "c.op", "c.order_id", "c.evt_ts", "c.cluster_t")


def consumer_lag(envelopes: DataFrame, positions: DataFrame, alert_seconds: float = 5.0) -> DataFrame:
    """Per capture consumer: changes still to replay and how far its saved position trails.

    ``pending`` counts distinct changes after the saved position (as
    ``changes_after`` replays them); ``behind_sec`` is the newest cluster time
    among them minus the saved one (0 with nothing pending, NULL with no saved
    position); ``lagging`` marks consumers more than ``alert_seconds`` behind.
    """
    pending = (
        changes_after(envelopes, positions)
        .groupBy("consumer")
        .agg(F.count(F.lit(1)).alias("pending"), F.max("cluster_t").alias("newest_t"))
    )
    behind = F.when(F.col("cluster_t").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("newest_t") - F.col("cluster_t"), F.lit(0))
    )
    return positions.select("consumer", "cluster_t").join(pending, "consumer", "left").select(
        "consumer",
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
        behind.cast("bigint").alias("behind_sec"),
        F.coalesce(behind > F.lit(alert_seconds), F.lit(False)).alias("lagging"),
    )


def op_mix(changes: DataFrame) -> DataFrame:
    """Changes per raw operation type (each token once) and those with a null document."""
    rows = changes.filter(~F.col("malformed"))
    with_token = rows.filter(F.col("token").isNotNull()).groupBy("token").agg(
        F.first("operation_type").alias("operation_type"),
        F.first("document_state").alias("document_state"),
    )
    without_token = rows.filter(F.col("token").isNull()).select("operation_type", "document_state")
    once = with_token.select("operation_type", "document_state").unionByName(without_token)
    return once.groupBy("operation_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count_if(F.col("document_state") == F.lit("null")).cast("bigint").alias("null_documents"),
    )
