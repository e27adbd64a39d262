"""Orders followed across topic and warehouse, on small rows made up for the tests."""

import datetime as dt
import json
from collections import Counter

from changelake.operators import ingest
from changelake.plans import stream_jobs
from changelake.streaming.capture import read_change_stream, read_published, saved_position, start_capture

T0 = dt.datetime(2026, 3, 1)
DAY = 86_400


def at(seconds, seq=1):
    return f"Timestamp({int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) + seconds}, {seq})"


def topic(spark, changes):
    """Valid records from (change id, op, order id, payload, event time)."""
    rows = [
        (json.dumps(dict(zip(["change_id", "op", "order_id", "payload", "evt_ts"], c))).encode(), "t", i % 3, i, T0 + dt.timedelta(seconds=i), 0)
        for i, c in enumerate(changes)
    ]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    return ingest.valid_events(ingest.parse_envelope(records))


def warehouse(spark, rows):
    return spark.createDataFrame(rows, "change_id string, op string, order_id string, amount double, evt_ts string")


def test_capture_saves_its_position(spark, scratch_dir):
    def line(token, seconds):
        return json.dumps({"_id": {"_data": token}, "operationType": "delete", "clusterTime": {"$timestamp": {"t": seconds, "i": 1}}, "documentKey": {"_id": {"$oid": "1"}}})

    for batch in (["x1", "x3"], ["x2"], []):
        if batch:
            spark.createDataFrame([(line(t, int(t[1])),) for t in batch], "doc string").write.mode("append").parquet(f"{scratch_dir}/docs")
        docs = read_change_stream(spark, f"{scratch_dir}/docs")
        start_capture(docs, f"{scratch_dir}/checkpoint", topic_path=f"{scratch_dir}/topic", positions_path=f"{scratch_dir}/positions").awaitTermination()
    assert tuple(saved_position(spark, f"{scratch_dir}/positions").first()) == ("x3", 3, 1)
    published = stream_jobs.published_envelopes(read_published(spark, f"{scratch_dir}/topic"))
    assert Counter(r.change_id for r in published.collect()) == {f"{{'_data': 'x{k}'}}": 1 for k in (1, 2, 3)}
