"""Streaming jobs: final sink contents against SQL statement and the batch jobs."""

import pytest


JOBS = [
    "op_counts_stream",
    "high_value_stream",
    "topic_publish",
    "current_documents_stream",
    "topic_source",
    "change_source",
    "dedupe_changes",
    "rejected_events",
    "ingest_with_quarantine",
]


def test_published_keys_keep_one_partition(spark, odd, scratch_dir):
    from pyspark.sql import functions as F

    from changelake.streaming.capture import publishable

    docs = spark.read.parquet(f"{odd}/change_docs.parquet")
    records = publishable(docs, 0, 10, "cdc_orders")
    per_key = records.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.filter(F.col("n") > 1).count() == 0
    assert records.select("partition", "offset").distinct().count() == records.count()
