"""Storage tiers, erasure of users and the registry of document structures."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from changelake.operators import erasure, ingest
from changelake.operators.capture import change_rows
from changelake.operators.document_schemas import schema_versions
from changelake.schemas import WAREHOUSE
from changelake.sources.tiered_table import read_tiers, settle_tiers
from changelake.sources.warehouse_table import compact, read_warehouse, write_base, write_batch
T0 = dt.datetime(2026, 3, 1)


def change(change_id, order_id, day):
    seconds = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) + 86_400 * day if day is not None else None
    return (change_id, "U", order_id, 1.0, False, None if day is None else f"Timestamp({seconds}, 1)", T0, T0)


def test_orders_move_between_tiers(spark, scratch_dir):
    path = f"{scratch_dir}/tiers"

    def tiers():
        return {r.change_id: r.tier for r in read_tiers(spark, path).collect()}

    def day(n):
        return (T0 + dt.timedelta(days=n)).replace(tzinfo=dt.timezone.utc)

    rows = [change("a", "1", 0), change("b", "1", 5), change("c", "2", 0), change("d", "3", None), change("e", None, 0)]
    assert tiers() == {}
    settle_tiers(spark, path, spark.createDataFrame(rows, WAREHOUSE), day(7))
    assert tiers() == {"a": "hot", "b": "hot", "c": "warm", "d": "hot", "e": "warm"}
    settle_tiers(spark, path, now=day(21))
    assert tiers() == {"a": "warm", "b": "warm", "c": "cold", "d": "hot", "e": "cold"}
    # A new change wakes a cold order: all its rows come back.
    settle_tiers(spark, path, spark.createDataFrame([change("f", "2", 22)], WAREHOUSE), day(22))
    assert tiers() == {"a": "warm", "b": "warm", "c": "hot", "f": "hot", "d": "hot", "e": "cold"}
    assert read_tiers(spark, path).count() == 6
    # Rows that a stopped run left behind do not count.
    stray = spark.createDataFrame([change("g", "9", 0)], WAREHOUSE).withColumns({"tier": F.lit("hot"), "run": F.lit(3)})
    stray.write.mode("append").partitionBy("tier", "run").parquet(path)
    settle_tiers(spark, path, now=day(22))
    assert "g" not in tiers() and len(tiers()) == 6


def test_erasure(spark, scratch_dir):
    def value(change_id, order_id, user_id):
        return json.dumps({"change_id": change_id, "op": "U", "order_id": order_id, "payload": {"user_id": user_id}, "evt_ts": None}).encode()

    # Made up for the test: users u1 and u2, and values that cannot be parsed.
    values = [
        (b"1", value("a", "1", "u1")), (b"1", value("b", "1", "None")), (b"2", value("c", "2", "u2")), (None, value("d", "None", "u1")),
        (b"None", value("e", "None", "u2")), (b"1", None), (b"3", b"\xff cut off u1"), (b"3", b"\xff cut off"), (None, None), (b"4", value("f", "1", "u2")),
    ]
    rows = [(key, text, "t", 0, n, T0, 0) for n, (key, text) in enumerate(values)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    parsed = ingest.parse_envelope(records)
    named = erasure.named_users(parsed)
    assert erasure.most_named_user(named) == "u2"
    orders = erasure.orders_of(named, ["u1", "None"])
    assert [r.order_id for r in orders.collect()] == ["1"]
    left = erasure.records_without(parsed, orders, ["u1", "None"])
    assert sorted(r.offset for r in left.collect()) == [2, 4, 7, 8]
    assert erasure.orders_of(erasure.named_users(left), ["u1"]).isEmpty()

    # A replayed load does not bring erased rows back.
    table, cleaned = f"{scratch_dir}/old", f"{scratch_dir}/new"
    write_base(spark.createDataFrame([change("a", "1", 0), change("c", "2", 0), change("x", None, 0)], WAREHOUSE), table)
    load = spark.createDataFrame([change("b", "1", 1)], WAREHOUSE).drop("loaded_at").withColumn("batch_id", F.lit(0))
    write_batch(load, table, 0)
    compact(spark, table, cleaned, keep=lambda rows: erasure.without_orders(rows, orders))
    assert not write_batch(load, cleaned, 0)
    assert sorted(r.change_id for r in read_warehouse(spark, cleaned).collect()) == ["c", "x"]


def test_document_structures(spark):
    documents = [
        '{"b": 1, "a": "1"}', '{"a": "true", "b": 1.5e300}', '{"a": null, "b": {"$date": "x"}}', '{"a": {"$x": 1, "y": 2}, "b": [1], "A": true}', "{}", "null", '"text"',
    ]
    lines = [(f'{{"clusterTime": {{"$timestamp": {{"t": {100 - n}, "i": 1}}}}, "fullDocument": {d}}}',) for n, d in enumerate(documents)]
    lines += [('{"fullDocument": {"z": 1}}',), ('{"fullDocument": {"z": 1}} more',), ("",), (None,)]
    got = [(r.version, r.fields, r.documents) for r in schema_versions(change_rows(spark.createDataFrame(lines, "doc string"))).orderBy("version").collect()]
    assert got == [
        (1, [], 1), (2, ["A boolean", "a object", "b array"], 1), (3, ["a null", "b $date"], 1), (4, ["a text", "b number"], 2), (5, ["z number"], 1),
    ]
