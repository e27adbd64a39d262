"""Streaming behaviour: watermarked deduplication, restarts and commit-log reads.

Records and stage rows here are made up for the tests.
"""

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from changelake.operators import ingest
from changelake.schemas import STAGE, TOPIC_RECORD
from changelake.sources.warehouse_table import read_warehouse
from changelake.streaming.load import start_loader

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _record(offset, change, minute, arrival):
    t = int((T0 + dt.timedelta(minutes=minute) - dt.datetime(1970, 1, 1)).total_seconds())
    value = {"change_id": change, "op": "U", "order_id": "o1", "payload": {"amount": "1"}, "evt_ts": f"Timestamp({t}, 1)"}
    return (b"o1", json.dumps(value).encode(), "cdc_orders", 0, offset, arrival, 0)


def _write(spark, path, rows):
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(path)


def test_loader_ignores_stray_files_and_keeps_load_times(spark, scratch_dir):
    stage = f"{scratch_dir}/stage"
    feed = f"{scratch_dir}/feed"
    rows = [("c1", "U", "o", 1.0, False, "Timestamp(1, 1)", T0)]
    spark.createDataFrame(rows, STAGE).write.parquet(f"{feed}/0")
    copy = spark.readStream.schema(STAGE).option("recursiveFileLookup", "true").parquet(feed)
    (
        copy.writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch_dir}/ck-feed")
        .option("path", stage)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    stray = [("stray", "U", "o", 2.0, False, "Timestamp(1, 1)", T0)]
    spark.createDataFrame(stray, STAGE).write.mode("append").parquet(stage)
    warehouse = f"{scratch_dir}/warehouse"
    start_loader(spark, stage, warehouse, f"{scratch_dir}/ck-load").awaitTermination()
    first = read_warehouse(spark, warehouse).collect()
    assert [r.change_id for r in first] == ["c1"]
    start_loader(spark, stage, warehouse, f"{scratch_dir}/ck-load").awaitTermination()
    assert read_warehouse(spark, warehouse).collect() == first
    assert read_warehouse(spark, warehouse).filter(F.col("change_id") == "stray").count() == 0


def _split_topic(spark, root, folder, parts=3):
    """Copy the topic table into ``parts`` files by broker-time slice, oldest first."""
    topic = spark.read.parquet(f"{root}/topic_records.parquet")
    lo, hi = topic.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / parts
    for k in range(parts):
        part = topic.filter(F.col("timestamp") >= F.lit(lo + step * k))
        if k < parts - 1:
            part = part.filter(F.col("timestamp") < F.lit(lo + step * (k + 1)))
        part.coalesce(1).write.parquet(f"{folder}/slice={k}")
        time.sleep(1.1)


def _stream(spark, folder, max_files=1):
    return (
        spark.readStream.schema(TOPIC_RECORD)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files))
        .parquet(folder)
    )


def test_first_deliveries_stream_equals_batch(spark, odd, scratch_dir):
    from changelake.plans import topic_reports
    from changelake.streaming.dedupe import read_first_deliveries, start_first_deliveries

    topic = f"{scratch_dir}/topic"
    _split_topic(spark, odd, topic)
    out = f"{scratch_dir}/first"
    valid = ingest.valid_events(ingest.parse_envelope(_stream(spark, topic)))
    start_first_deliveries(valid, out, f"{scratch_dir}/ck").awaitTermination()
    start_first_deliveries(ingest.valid_events(ingest.parse_envelope(_stream(spark, topic))), out, f"{scratch_dir}/ck").awaitTermination()
    got = sorted(read_first_deliveries(spark, out).drop("timestamp").collect())
    want = sorted(topic_reports.dedupe_changes_report(spark, odd).collect())
    assert got == want


def test_topic_and_change_streams_equal_batch_reads(spark, odd, scratch_dir):
    from changelake.operators.capture import change_rows
    from changelake.plans import capture_reports, topic_reports
    from changelake.streaming.capture import read_change_stream

    topic = f"{scratch_dir}/topic"
    _split_topic(spark, odd, topic)
    (
        _stream(spark, topic)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch_dir}/ck-topic")
        .option("path", f"{scratch_dir}/topic-copy")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    copied = spark.read.schema(TOPIC_RECORD).parquet(f"{scratch_dir}/topic-copy").distinct()
    assert sorted(map(repr, copied.collect())) == sorted(map(repr, topic_reports.topic_source_report(spark, odd).collect()))

    docs = read_change_stream(spark, odd, file_glob="change_docs.parquet")
    cols = ["malformed", "token", "operation_type", "document_id", "cluster_t", "cluster_i", "document_state"]
    (
        change_rows(docs)
        .select(*cols)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch_dir}/ck-docs")
        .option("path", f"{scratch_dir}/docs")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    streamed = spark.read.parquet(f"{scratch_dir}/docs").collect()
    assert sorted(map(repr, streamed)) == sorted(map(repr, capture_reports.change_source_report(spark, odd).collect()))


def test_change_documents_from_json_lines(spark, scratch_dir):
    from changelake.sources.changes import read_changes

    # Made-up change documents, one per line, with a cut-off line and an empty one.
    lines = [
        '{"_id": {"_data": "82AA"}, "operationType": "insert", "clusterTime": {"$timestamp": {"t": 5, "i": 1}},'
        ' "documentKey": {"_id": {"$oid": "65a5"}}, "fullDocument": {"amount": {"$numberDecimal": "10.5"}}}',
        '{"_id": {"_data": "82AB"}, "operationType": "update", "documentKey": {"_id": 42}, "fullDocument": null}',
        '{"_id": {"_data": "82AC"}, "operationType": "del',
        "",
    ]
    folder = f"{scratch_dir}/docs"
    import os

    os.makedirs(folder)
    with open(f"{folder}/part-0.json", "w") as out:
        out.write("\n".join(lines) + "\n")
    batch = read_changes(spark, folder).select("malformed", "token", "document_id", "cluster_t", "document_state").collect()
    assert [tuple(r) for r in batch] == [
        (False, "82AA", "65a5", 5, "object"),
        (False, "82AB", "42", None, "null"),
        (True, None, None, None, None),
        (True, None, None, None, None),
    ]
    stream = read_changes(spark, folder, streaming=True).select("malformed", "token", "document_id", "cluster_t", "document_state")
    (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch_dir}/ck")
        .option("path", f"{scratch_dir}/out")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert sorted(map(repr, spark.read.parquet(f"{scratch_dir}/out").collect())) == sorted(map(repr, batch))


def test_capture_restart_publishes_each_change_once(spark, odd, scratch_dir):
    from changelake.streaming.capture import read_change_stream, read_published, start_capture

    def run():
        docs = read_change_stream(spark, odd, file_glob="change_docs.parquet")
        start_capture(docs, f"{scratch_dir}/ck", topic_path=f"{scratch_dir}/topic").awaitTermination()
        return read_published(spark, f"{scratch_dir}/topic").count()

    from changelake.plans.capture_reports import build_envelope_report

    first = run()
    assert first == build_envelope_report(spark, odd).count()
    assert run() == first
