"""Opt-in deduplication of changes within an event-time watermark.

The default pipeline never drops a change for lateness: the warehouse is keyed
by change id, so redeliveries are resolved at load time however late they
come.  This operator instead removes repeated change ids while the stream runs
and keeps only ``delay`` of event time in state, at the price of dropping
changes whose event time is older than the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.operators.reports import with_position
from changelake.operators.topic_state import dedupe_changes
from changelake.streaming import AVAILABLE_NOW, with_trigger, write_once

DEFAULT_DELAY = "10 minutes"


def dedupe_stream(valid: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """First arrival of each change id; changes later than the watermark are dropped.

    A repeat is recognised while the watermark has not passed the first
    arrival's event time plus ``delay``.  Spark judges lateness against the
    watermark of the previous micro-batch, so a late change is dropped from
    the batch after the one that moved the watermark past it.  Rows without an
    event position cannot be placed against the watermark and are left out.
    """
    positioned = with_position(valid).filter(F.col("event_time").isNotNull())
    return positioned.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["change_id"])


def start_first_deliveries(
    valid: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep each change id's first delivery (earliest topic time, then partition, offset).

    There is no time bound: the state holds one entry per change id ever seen
    and lives in the checkpoint, so a late redelivery is still recognised and a
    late first arrival still replaces a later-timestamped copy, across
    restarts.  Each trigger writes the change ids it updated into its own
    batch folder; ``read_first_deliveries`` resolves the newest entry per id.
    For very many change ids, use the RocksDB state store provider.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("update_batch", F.lit(batch_id).cast("bigint")), f"{path}/update_batch={batch_id}")

    writer = dedupe_changes(valid).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, trigger).start()


def read_first_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The current first delivery of each change id from ``start_first_deliveries``."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(path)
    latest = rows.groupBy("change_id").agg(
        F.max_by(F.struct("partition", "offset", "timestamp", "op", "order_id", "evt_ts"), "update_batch").alias("r")
    )
    return latest.select("change_id", "r.*")
