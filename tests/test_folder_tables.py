"""Streaming jobs over tables that are folders of several files."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from changelake.plans import stream_jobs as s
from changelake.streaming.capture import publishable


def _document(token, operation, order, seconds, amount):
    return json.dumps(
        {
            "_id": {"_data": token},
            "operationType": operation,
            "clusterTime": {"$timestamp": {"t": seconds, "i": 1}},
            "documentKey": {"_id": order},
            "fullDocument": {"order_id": order, "user_id": "u", "status": "CREATED", "amount": amount, "currency": "USD"},
        }
    )


@pytest.fixture(scope="module")
def folders(spark):
    """Change documents made up for the test and their topic, with one record whose value is cut off on purpose."""
    root = tempfile.mkdtemp(prefix="changelake-folders-")
    lines = [_document("t1", "insert", "a", 100, 15.5), _document("t2", "update", "a", 200, 1500.0), _document("t3", "insert", "b", 300, 7.0)]
    docs = spark.createDataFrame([(line,) for line in lines], "doc string").repartition(3)
    docs.write.parquet(f"{root}/change_docs.parquet")
    records = publishable(docs, 0, 2, "orders")
    broken = records.limit(1).withColumn("value", F.lit(b"{")).withColumn("offset", F.lit(99).cast("bigint"))
    records.unionByName(broken).repartition(3).write.parquet(f"{root}/topic_records.parquet")
    return root


#: Columns and rows that each job returns.
EXPECTED = {
    "capture_to_topic": (["msg_key", "op"], [("a", "I"), ("a", "U"), ("b", "I")]),
    "current_documents_stream": (["order_id", "amount"], [("a", 1500.0), ("b", 7.0)]),
    "first_deliveries": (["order_id", "op"], [("a", "I"), ("a", "U"), ("b", "I")]),
    "end_to_end_load": (["order_id", "amount"], [("a", 15.5), ("a", 1500.0), ("b", 7.0)]),
    "dedupe_changes": (["order_id", "op"], [("a", "I"), ("a", "U"), ("b", "I")]),
    "high_value_stream": (["order_id", "amount"], [("a", 1500.0)]),
    "ingest_with_quarantine": (["outcome"], [("malformed_json",), ("staged",), ("staged",), ("staged",)]),
    "op_counts_stream": (["op", "count"], [("I", 2), ("U", 1)]),
    "stage_sink": (["order_id", "amount"], [("a", 15.5), ("a", 1500.0), ("b", 7.0)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_reads_every_file_of_a_table(spark, folders, name):
    columns, rows = EXPECTED[name]
    assert sorted(map(tuple, getattr(s, f"{name}_report")(spark, folders).select(*columns).collect())) == rows
