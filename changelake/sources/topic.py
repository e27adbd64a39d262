"""The keyed topic: a Kafka topic, or offline a folder of Parquet files with the
same seven columns a Kafka reader returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.schemas import DEFAULT_TOPIC, TOPIC_RECORD

RECORD_KEY = ["topic", "partition", "offset"]

# Producer settings of the publishing side: wait for all replicas, retry three
# times, time out after 30 s.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.request.timeout.ms": "30000",
}


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    streaming: bool = False,
    file_glob: str | None = None,
    bootstrap: str | None = None,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic from ``starting`` and return the reader's seven columns.

    With ``bootstrap`` the Kafka source is used; otherwise ``path`` is a folder of
    Parquet record files (``file_glob`` narrows which ones).  ``max_per_trigger``
    caps the records (Kafka) or files (folder) taken per micro-batch.
    """
    if bootstrap is not None:
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
        )
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = (spark.readStream if streaming else spark.read).schema(TOPIC_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: an export may repeat a (topic, partition, offset).

    Copies are identical in every column, so a hash ``distinct`` over the
    projected columns keeps exactly one; callers parse and project first, so
    the shuffle moves only the columns they need.  Map columns cannot be
    grouped on, so with one present the copies are dropped by record key.
    """
    if any(f.dataType.typeName() == "map" for f in df.schema.fields):
        return df.dropDuplicates(RECORD_KEY)
    return df.distinct()


def write_topic(
    df: DataFrame,
    path: str | None = None,
    *,
    bootstrap: str | None = None,
    topic: str = DEFAULT_TOPIC,
    mode: str = "append",
) -> None:
    """Publish ``key``/``value`` records (batch).  Offline, append Parquet files."""
    if bootstrap is not None:
        writer = df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
        writer.option("topic", topic).save()
        return
    df.write.mode(mode).parquet(path)
