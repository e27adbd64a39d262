"""Declared schemas of every table and message the engine reads or writes.

Schemas are always declared, never inferred: a stream needs a fixed schema and
inference over very large inputs costs a full extra pass.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Default topic and broker of the capture job.
DEFAULT_TOPIC = "cdc_orders"
DEFAULT_BOOTSTRAP = "localhost:9092"

# The envelope carried on the topic: four text fields and an open text map.
ENVELOPE = StructType(
    [
        StructField("change_id", StringType()),
        StructField("op", StringType()),
        StructField("order_id", StringType()),
        StructField("payload", MapType(StringType(), StringType())),
        StructField("evt_ts", StringType()),
    ]
)

# The envelope as read off the wire: every field as text, the payload as its JSON text.
ENVELOPE_WIRE = StructType([StructField(name, StringType()) for name in ENVELOPE.names])

# The fields of a change-stream document (relaxed extended JSON) that the capture job
# reads, each as text: nested objects arrive as their JSON text and are read on their
# own, so a field of an unexpected type is NULL and the rest of the document stays.
CHANGE_DOCUMENT_WIRE = StructType(
    [StructField(name, StringType()) for name in ["operationType", "_id", "documentKey", "fullDocument", "clusterTime"]]
)
CLUSTER_TIME = StructType(
    [StructField("$timestamp", StructType([StructField("t", StringType()), StructField("i", StringType())]))]
)

# Rows of an exported change stream: one JSON document per line.
CHANGE_LINES = StructType([StructField("doc", StringType())])

# The seven columns a topic reader returns.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The seven columns of the Parquet stage written by the ingest job.
STAGE = StructType(
    [
        StructField("change_id", StringType()),
        StructField("op", StringType()),
        StructField("order_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("is_high_value", BooleanType()),
        StructField("evt_ts", StringType()),
        StructField("processed_at", TimestampType()),
    ]
)

STAGE_COLUMNS = [f.name for f in STAGE.fields]

# A stage row together with the file it was written to.
STAGE_FILE_ROWS = StructType(STAGE.fields + [StructField("stage_file", StringType())])

# The stage's commit log: one row per committed file.
STAGE_COMMITS = StructType(
    [
        StructField("stage_file", StringType()),
        StructField("batch_id", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

# The warehouse table, unique on change_id.
WAREHOUSE = StructType(STAGE.fields + [StructField("loaded_at", TimestampType())])

WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE.fields]

# Saved resume positions of capture listeners.
CAPTURE_RESUME = StructType(
    [
        StructField("consumer", StringType()),
        StructField("resume_token", StringType()),
        StructField("cluster_t", LongType()),
        StructField("cluster_i", LongType()),
        StructField("saved_at", TimestampType()),
    ]
)

# The op codes a valid envelope may carry.
OP_CODES = ["I", "U", "R", "D"]

# Payload fields the capture job forwards, with the defaults it uses when the
# document lacks the field.
PAYLOAD_DEFAULTS = {
    "order_id": "",
    "user_id": "",
    "status": "",
    "amount": "0",
    "currency": "USD",
}
