"""Capture, ingest and load chained from change documents to the warehouse.

Three streaming queries, each with its own checkpoint: capture publishes to a
keyed record folder, ingest reads that folder into the Parquet stage, and the
loader upserts committed stage files into the warehouse.  With the
available-now trigger each step drains what the previous one produced.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changelake.sources.warehouse_table import read_warehouse
from changelake.streaming import AVAILABLE_NOW
from changelake.streaming.capture import publish_snapshot, read_published, start_capture
from changelake.streaming.ingest import start_ingest
from changelake.streaming.load import start_loader


@dataclass(frozen=True)
class Layout:
    """Folders of one end-to-end deployment under a shared root."""

    root: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    def checkpoint(self, step: str) -> str:
        return f"{self.root}/checkpoints/{step}"


def run_once(
    spark: SparkSession, docs: DataFrame, layout: Layout, snapshot: DataFrame | None = None, since: dt.datetime | None = None
) -> DataFrame:
    """Drain ``docs`` through capture, ingest and load; return the warehouse.

    With ``snapshot``, documents that the collection held at ``since``, these come first and
    only later changes follow.
    """
    if snapshot is not None:
        publish_snapshot(snapshot, layout.topic)
    start_capture(docs, layout.checkpoint("capture"), topic_path=layout.topic, trigger=AVAILABLE_NOW, since=since).awaitTermination()
    records = read_published(spark, layout.topic, streaming=True)
    start_ingest(records, layout.stage, layout.checkpoint("ingest"), AVAILABLE_NOW).awaitTermination()
    start_loader(spark, layout.stage, layout.warehouse, layout.checkpoint("load"), AVAILABLE_NOW).awaitTermination()
    return read_warehouse(spark, layout.warehouse)
