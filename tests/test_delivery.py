"""Nothing is lost or repeated: late partitions, half-written batches, later loads."""

import datetime as dt
import json
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from changelake.functions import event_position
from changelake.operators import ingest
from changelake.schemas import STAGE, WAREHOUSE
from changelake.sources import warehouse_table as wt
from changelake.sources.warehouse_totals import load_with_totals, read_totals, start_with_totals
from changelake.streaming import write_once
from changelake.streaming.capture import publishable, read_change_stream, read_published, start_capture

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _batch(spark, batch, rows):
    made = [(c, "U", "o", a, False, "Timestamp(5, 1)", p) for c, a, p in rows]
    return spark.createDataFrame(made, STAGE).withColumn("batch_id", F.lit(batch).cast("bigint"))


def test_replay_completes_a_half_written_batch(spark, scratch_dir):
    folder, rows = f"{scratch_dir}/batch=0", spark.range(100)
    rows.where("id < 10").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert write_once(rows, folder) and not write_once(rows, folder)
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == list(range(100))


def test_later_load_wins_also_after_compaction(spark, scratch_dir):
    path, into = f"{scratch_dir}/table", f"{scratch_dir}/compacted"
    wt.write_batch(_batch(spark, 0, [("c", 1.0, T0), ("d", 4.0, T0)]), path, 0)
    wt.write_batch(_batch(spark, 1, [("c", 2.0, T0 - dt.timedelta(hours=1))]), path, 1)
    wt.compact(spark, path, into)
    wt.write_batch(_batch(spark, 2, [("d", 5.0, T0 - dt.timedelta(hours=2))]), into, 2)
    assert {r.change_id: r.amount for r in wt.read_warehouse(spark, into).collect()} == {"c": 2.0, "d": 5.0}


def test_half_written_load_stays_invisible_until_replayed(spark, scratch_dir):
    path, rows = f"{scratch_dir}/table", _batch(spark, 0, [("a", 1.0, T0), ("b", 2.0, T0)])
    wt.ensure_table(spark, path)
    part = rows.where("change_id = 'a'").withColumn("loaded_at", F.current_timestamp())
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/load_batch=0")
    assert wt.read_warehouse(spark, path).count() == 0
    assert wt.write_batch(rows, path, 0) and wt.read_warehouse(spark, path).count() == 2


def test_only_a_whole_object_is_an_envelope(spark):
    whole = json.dumps({"change_id": "c", "op": "I", "order_id": "o"})
    values = [whole, f"{whole} trailing", f"{whole}{whole}", f"{whole},{whole}", "", "null", "[1]", whole[:-3], f"{whole}]", f"{whole}] more"]
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "n int, value binary")
    assert [r.malformed for r in ingest.parse_envelope(rows).orderBy("n").collect()] == [False] + [True] * 9


def test_position_rejects_a_trailing_newline(spark):
    rows = spark.createDataFrame([("Timestamp(5, 1)",), ("Timestamp(5, 1)\n",)], "t string")
    assert [r.p is None for r in rows.select(event_position(F.col("t")).alias("p")).collect()] == [False, True]


def _change_line(k, t):
    document = {"_id": {"_data": f"x{k}"}, "operationType": "insert", "documentKey": {"_id": f"o{k % 3}"}}
    return (json.dumps(document | ({"clusterTime": {"$timestamp": {"t": t, "i": k}}} if t else {})),)


def test_a_half_published_capture_batch_ends_with_each_record_once(spark, scratch_dir):
    """Change lines made up for the test; some repeat, some have no cluster time."""
    lines = [_change_line(k, 1000 + k % 7 * 40 if k % 5 else None) for k in range(60)]
    docs = spark.createDataFrame(lines + lines[:20], "doc string")
    docs.write.parquet(f"{scratch_dir}/docs")
    half = publishable(docs.repartition(5), 0, 4, "t").where("offset < 9")
    unmarked = half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(f"{scratch_dir}/topic/capture_batch=0")
    start_capture(read_change_stream(spark, f"{scratch_dir}/docs"), f"{scratch_dir}/checkpoint", topic_path=f"{scratch_dir}/topic", topic="t", partitions=4).awaitTermination()
    records = read_published(spark, f"{scratch_dir}/topic")
    rows = ingest.parse_envelope(records).select("partition", "offset", "key", "change_id", "evt_ts").collect()
    assert Counter(r.change_id for r in rows) == Counter(f"{{'_data': 'x{k}'}}" for k in [*range(60), *range(20)])
    for partition in {r.partition for r in rows}:
        assert sorted(r.offset for r in rows if r.partition == partition) == list(range(sum(r.partition == partition for r in rows)))
    for key in {r.key for r in rows}:
        times = [r.evt_ts for r in sorted(rows, key=lambda r: r.offset) if r.key == key]
        assert len({r.partition for r in rows if r.key == key}) == 1 and times == sorted(times, key=lambda t: (t == "None", int(re.findall(r"\d+|$", t)[0] or 0)))


def test_a_replay_after_compaction_changes_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    batches = [_batch(spark, n, [("c", float(n), T0), (f"own{n}", 1.0, T0)]) for n in range(5)]
    wt.write_base(_batch(spark, 0, [("c", 9.0, T0), ("old", 1.0, T0)]).withColumn("loaded_at", F.lit(T0)), path)
    for n in (0, 1, 3):
        assert wt.write_batch(batches[n], path, n)
    wt.compact(spark, path)
    wt.write_batch(batches[4], path, 4)
    wt.compact(spark, path)
    assert wt.table_contents(spark, path) == wt.Contents(-3, [(0, 1), (3, 4)], [])
    before = sorted(wt.read_loaded(spark, path).collect())
    assert not any(wt.write_batch(batches[n], path, n) for n in (0, 1, 3, 4))
    # The stage batches of earlier loads, taken together by a loader that groups them anew.
    assert wt.write_batch(batches[0].unionByName(batches[3]), path, 7) and sorted(wt.read_loaded(spark, path).collect()) == before
    assert {r.change_id: r.loaded_batch for r in before} == {"c": 4, "old": None, "own0": 0, "own1": 1, "own3": 3, "own4": 4}
    # A batch that arrives late brings new changes and replaces only older ones.
    assert wt.write_batch(batches[2], path, 2) and wt.read_loaded(spark, path).count() == 7
    assert {r.amount for r in wt.read_warehouse(spark, path).where("change_id = 'c'").collect()} == {4.0}


def test_totals_follow_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    rows = lambda batch, found: spark.createDataFrame([(c, op, o, a, False, None, T0, batch) for c, op, o, a in found], StructType([*STAGE.fields, StructField("batch_id", LongType())]))
    base = spark.createDataFrame([("a", "I", "o1", 1.0, False, None, T0, T0), ("b", "I", "o2", 1e25, False, None, T0, T0)], WAREHOUSE)
    loads = [rows(3, [("b", "X", "o1", 0.1), ("c", "D", "o3", None)]), rows(5, [("c", "U", "o4", 0.2), ("a", "I", "o4", float("inf"))])]
    batches = [spark.createDataFrame([(n,) for n in ids], "batch_id long") for ids in ([3, 4], [5])]
    start_with_totals(base, path)
    for load in (0, 0, 1, 0):
        load_with_totals(loads[load], batches[load], path, load)
    columns = ["batch_id", "inserted", "replaced", "total_events", "inserts", "deletes", "unique_orders", "finite_amount", "unpriced_events"]
    got = [tuple(r) for r in read_totals(spark, path).select(columns).orderBy("batch_id").collect()]
    assert got == [(-1, 2, 0, 2, 2, 0, 2, 1e25 + 1, 0), (3, 1, 1, 3, 1, 1, 2, 1.1, 1), (4, 0, 0, 3, 1, 1, 2, 1.1, 1), (5, 0, 2, 3, 1, 0, 2, 0.3, 1)]
