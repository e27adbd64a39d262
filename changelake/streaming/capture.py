"""The capture job: exported change documents to the keyed topic.

Change documents are read as a file stream with a declared schema; the
stream's checkpoint is the saved read position, so a restart continues after
the last published change.  Each micro-batch is turned into envelopes and
published keyed by order id: to Kafka, or offline to a folder of record files
with the reader's seven columns, one folder per batch, written once.  A batch that
stopped halfway is completed: its records have the same places in every attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.operators.capture import change_rows, encode_records, in_key_order, place_records, to_envelope
from changelake.operators.collection import snapshot_changes
from changelake.schemas import CHANGE_LINES, DEFAULT_TOPIC, TOPIC_RECORD
from changelake.sources.topic import RECORD_KEY, write_topic
from changelake.streaming import AVAILABLE_NOW, with_trigger, write_once

DEFAULT_PARTITIONS = 10
TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]
# Offsets of one publish batch start at batch_id << OFFSET_BITS.
OFFSET_BITS = 40
# A snapshot comes before every batch; its offsets are negative.
SNAPSHOT_BATCH = -1


def read_change_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Exported change documents as a stream of ``doc`` lines (Parquet or JSON-lines text)."""
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fmt == "text":
        return reader.text(path).withColumnRenamed("value", "doc")
    return reader.schema(CHANGE_LINES).parquet(path)


def _records(docs: DataFrame, topic: str, since: dt.datetime | None) -> DataFrame:
    """Keyed records of the documents; with ``since``, without those known to be older."""
    changes = change_rows(docs)
    if since is not None:
        changes = changes.where(F.col("cluster_t").isNull() | (F.col("cluster_t") >= int(since.timestamp())))
    return encode_records(to_envelope(changes), topic)


def publishable(docs: DataFrame, batch_id: int, partitions: int, topic: str, since: dt.datetime | None = None) -> DataFrame:
    """Topic records of one batch of documents, each with the place that it has in every attempt."""
    placed = place_records(_records(docs, topic, since), partitions)
    return placed.select(
        "key",
        "value",
        "topic",
        "partition",
        (F.lit(batch_id << OFFSET_BITS) + F.col("offset")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def last_position(docs: DataFrame) -> DataFrame:
    """The latest change of a batch by cluster time: its resume token and position (no row without a token)."""
    changes = change_rows(docs).filter(F.col("token").isNotNull())
    latest = F.max(F.struct("cluster_t", "cluster_i", "token")).alias("last")
    return changes.agg(latest).filter(F.col("last").isNotNull()).select(
        F.col("last.token").alias("resume_token"), "last.cluster_t", "last.cluster_i"
    )


def start_capture(
    docs: DataFrame,
    checkpoint: str,
    topic_path: str | None = None,
    bootstrap: str | None = None,
    topic: str = DEFAULT_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    trigger: str = AVAILABLE_NOW,
    positions_path: str | None = None,
    since: dt.datetime | None = None,
) -> StreamingQuery:
    """Start the checkpointed capture stream publishing to Kafka or a record folder.

    The checkpoint holds the read position that a restart goes on from.  With
    ``positions_path``, the resume token of each published batch's latest change is saved
    there too, for a listener that has to reconnect to the database.

    ``since`` leaves out changes from before it, which a snapshot covers already
    (``publish_snapshot``); changes without a cluster time are published.

    The record folder holds each record once, wherever a run stopped.  A Kafka broker has
    no record of earlier attempts, so there a repeated batch is sent again whole; readers
    tell the copies by their change id.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        if bootstrap is not None:
            write_topic(in_key_order(_records(batch, topic, since)), bootstrap=bootstrap, topic=topic)
        else:
            write_once(publishable(batch, batch_id, partitions, topic, since), f"{topic_path}/capture_batch={batch_id}", RECORD_KEY)
        if positions_path is not None:
            write_once(last_position(batch), f"{positions_path}/capture_batch={batch_id}")

    writer = docs.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def publish_snapshot(documents: DataFrame, topic_path: str, topic: str = DEFAULT_TOPIC, partitions: int = DEFAULT_PARTITIONS) -> bool:
    """Put the documents a collection already holds on the topic, before capture starts; False if they are there."""
    return write_once(publishable(snapshot_changes(documents), SNAPSHOT_BATCH, partitions, topic), f"{topic_path}/capture_batch={SNAPSHOT_BATCH}", RECORD_KEY)


def saved_position(spark: SparkSession, positions_path: str) -> DataFrame:
    """The resume token and position of the latest change published so far (one row, or none)."""
    saved = spark.read.option("recursiveFileLookup", "true").parquet(positions_path)
    return saved.orderBy(F.desc("cluster_t"), F.desc("cluster_i"), F.desc("resume_token")).limit(1)


def read_published(spark: SparkSession, topic_path: str, streaming: bool = False) -> DataFrame:
    """The record folder written by the capture job, as a batch or a stream."""
    reader = (spark.readStream if streaming else spark.read).schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
    return reader.parquet(topic_path)
