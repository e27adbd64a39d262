"""Hand-written edge cases for parsing, amounts, latest state, loading and recovery.

All rows here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from changelake.functions import event_position
from changelake.operators import ingest, reports, warehouse
from changelake.schemas import STAGE, WAREHOUSE
from changelake.sources import warehouse_table as wt

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _records(spark, values):
    rows = [(None if v is None else v.encode("utf-8") if isinstance(v, str) else v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset long")


def _reasons(spark, values):
    parsed = ingest.parse_envelope(_records(spark, values))
    out = ingest.with_outcome(parsed).orderBy("offset").collect()
    return [r.outcome for r in out], out


def test_malformed_values(spark):
    values = ["not json", '{"change_id": "a", "op": "I"', "[1, 2]", "", None, "null", b"\xff\xfe{}"]
    outcomes, _ = _reasons(spark, values)
    assert outcomes == ["malformed_json"] * len(values)


def test_reasons_in_order(spark):
    values = [
        "{}",
        '{"change_id": "a"}',
        '{"change_id": "a", "order_id": "o"}',
        '{"change_id": "a", "order_id": "o", "op": "i"}',
        '{"change_id": "a", "order_id": "o", "op": "X"}',
        '{"change_id": "a", "order_id": "o", "op": "U"}',
    ]
    outcomes, _ = _reasons(spark, values)
    assert outcomes == ["missing_change_id", "missing_order_id", "missing_op", "invalid_op", "invalid_op", "staged"]


def test_kept_envelopes(spark):
    values = [
        '{"change_id": 7, "order_id": "", "op": "D"}',
        '{"change_id": "b", "order_id": "None", "op": "U", "extra": 1}',
        '{"change_id": "c", "order_id": "o", "op": "I", "payload": "oops"}',
        '{"change_id": "d", "order_id": "o", "op": "R", "payload": [1]}',
        '{"change_id": "e", "order_id": "o", "op": "U", "payload": {"amount": 12.50, "b": true, "c": {"a": 1}}}',
    ]
    outcomes, rows = _reasons(spark, values)
    assert outcomes == ["staged"] * 5
    assert rows[0].change_id == "7" and rows[0].evt_ts is None
    assert rows[2].payload is None and rows[3].payload is None
    assert rows[4].payload == {"amount": "12.5", "b": "true", "c": '{"a":1}'}


AMOUNTS = [
    ("999.99", 999.99, False),
    ("1000", 1000.0, True),
    ("1e3", 1000.0, True),
    (" 12 ", 12.0, False),
    ("+5", 5.0, False),
    (".5", 0.5, False),
    ("5.", 5.0, False),
    ("", None, False),
    ("None", None, False),
    ("n/a", None, False),
    ("1,000", None, False),
    ("True", None, False),
    (None, None, False),
    ("1_000", 1000.0, True),
    ("1d", None, False),
    ("1f", None, False),
    ("0x1p3", None, False),
    ("1__0", None, False),
    ("inf", math.inf, True),
    ("1e999", math.inf, True),
    ("-inf", -math.inf, False),
    ("nan", math.nan, True),
    ("-nan", math.nan, True),
]


def _warehouse_rows(spark, rows):
    full = [(c, op, o, a, a is not None and a >= 1000, e, T0, T0) for c, op, o, a, e in rows]
    return spark.createDataFrame(full, WAREHOUSE)


def test_position_orders_counters_numerically(spark):
    df = _warehouse_rows(spark, [("c1", "U", "o", 1.0, "Timestamp(5, 9)"), ("c2", "U", "o", 2.0, "Timestamp(5, 10)")])
    assert [r.change_id for r in reports.latest_state(df).collect()] == ["c2"]
    assert [r.change_id for r in reports.latest_events(df).collect()] == ["c2"]


def test_ties_and_deletes(spark):
    df = _warehouse_rows(
        spark,
        [
            ("a1", "U", "o", 1.0, "Timestamp(5, 9)"),
            ("a2", "U", "o", 2.0, "Timestamp(5, 9)"),
            ("b1", "I", "p", 3.0, "Timestamp(1, 1)"),
            ("b2", "D", "p", 0.0, "Timestamp(2, 1)"),
            ("n1", "U", "q", 4.0, None),
            ("n2", "U", "q", 5.0, "Timestamp(5,9)"),
        ],
    )
    assert sorted(r.change_id for r in reports.latest_events(df).collect()) == ["a1", "a2", "b2"]
    state = {r.order_id: (r.change_id, r.op) for r in reports.latest_state(df).collect()}
    assert state == {"o": ("a2", "U"), "p": ("b2", "D")}
    assert [r.order_id for r in reports.live_orders(df).collect()] == ["o"]


def test_event_position_forms(spark):
    texts = ["Timestamp(5, 9)", "Timestamp(5,9)", "2026-03-05T10:56:45Z", "2026-03-05 10:56:45", "None", None, "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(event_position(F.col("t")).alias("p")).collect()]
    assert got[0] == (dt.datetime(1970, 1, 1, 0, 0, 5), 9)
    assert got[2] == got[3] == (dt.datetime(2026, 3, 5, 10, 56, 45), 0)
    assert got[1] is None and got[4] is None and got[5] is None and got[6] is None


def test_empty_warehouse(spark):
    empty = spark.createDataFrame([], WAREHOUSE)
    assert tuple(reports.totals(empty).first()) == (0, 0, 0.0)
    assert reports.avg_latency(empty).first()[0] is None
    pct = {r.measure: tuple(r)[1:] for r in reports.latency_percentiles(empty).collect()}
    assert pct == {"processed": (0, None, None, None), "loaded": (0, None, None, None)}


def _stage(spark, rows, processed=T0):
    return spark.createDataFrame([(c, "U", "o", a, False, "Timestamp(1, 1)", processed) for c, a in rows], STAGE)


def test_later_batch_wins_and_batch_is_deterministic(spark):
    first = _stage(spark, [("c", 1.0)]).withColumn("batch_id", F.lit(1).cast("bigint"))
    second = _stage(spark, [("c", 2.0), ("d", 5.0), ("d", 6.0)]).withColumn("batch_id", F.lit(2).cast("bigint"))
    rows = warehouse.load_rows(first.unionByName(second)).collect()
    assert {r.change_id: r.amount for r in rows} == {"c": 2.0, "d": 6.0}


def test_winner_prefers_nan_over_numbers(spark):
    rows = _stage(spark, [("c", 5.0), ("c", float("nan")), ("c", None)]).withColumn("batch_id", F.lit(1).cast("bigint"))
    assert math.isnan(warehouse.load_rows(rows).first().amount)


def test_replayed_batch_leaves_table_unchanged(spark, scratch_dir):
    path = f"{scratch_dir}/warehouse"
    batch = _stage(spark, [("c", 1.0)]).withColumn("batch_id", F.lit(0).cast("bigint"))
    assert wt.write_batch(batch, path, 0, now=T0)
    before = wt.read_warehouse(spark, path).collect()
    assert not wt.write_batch(batch, path, 0, now=T0 + dt.timedelta(hours=1))
    assert wt.read_warehouse(spark, path).collect() == before


def test_new_table_has_schema(spark, scratch_dir):
    path = f"{scratch_dir}/warehouse"
    wt.ensure_table(spark, path)
    wt.ensure_table(spark, path)
    table = wt.read_warehouse(spark, path)
    assert table.count() == 0
    assert [f.name for f in table.schema.fields] == [f.name for f in WAREHOUSE.fields]


def test_upsert_replaces_whole_rows(spark):
    table = _warehouse_rows(spark, [("c", "I", "o", 1.0, "Timestamp(1, 1)"), ("k", "I", "o", 9.0, "Timestamp(1, 2)")])
    batch = _stage(spark, [("c", 2.0), ("n", 3.0)]).withColumn("batch_id", F.lit(1).cast("bigint"))
    now = T0 + dt.timedelta(days=1)
    got = {r.change_id: (r.op, r.amount, r.loaded_at) for r in warehouse.upsert(table, batch, now).collect()}
    assert got == {"c": ("U", 2.0, now), "k": ("I", 9.0, T0), "n": ("U", 3.0, now)}


def test_compacted_table_reads_the_same(spark, scratch_dir):
    path, into = f"{scratch_dir}/warehouse", f"{scratch_dir}/compacted"
    first = _stage(spark, [("c", 1.0), ("d", 4.0)]).withColumn("batch_id", F.lit(0).cast("bigint"))
    later = T0 + dt.timedelta(minutes=1)
    second = _stage(spark, [("c", 2.0)], processed=later).withColumn("batch_id", F.lit(1).cast("bigint"))
    wt.write_batch(first, path, 0, now=T0)
    wt.write_batch(second, path, 1, now=later)
    before = sorted(wt.read_warehouse(spark, path).collect())
    assert {r.change_id: r.amount for r in before} == {"c": 2.0, "d": 4.0}
    wt.compact(spark, path, into)
    assert sorted(wt.read_warehouse(spark, into).collect()) == before


def test_snapshot_reads_by_event_date(spark, scratch_dir):
    path, into = f"{scratch_dir}/warehouse", f"{scratch_dir}/snapshot"
    day = 86400
    rows = [
        ("a", "U", "o", 1.0, False, f"Timestamp({day * 20000 + 5}, 1)", T0),
        ("b", "U", "o", 2.0, False, f"Timestamp({day * 20001 + 5}, 1)", T0),
        ("c", "U", "o", 3.0, False, None, T0),
    ]
    batch = spark.createDataFrame(rows, STAGE).withColumn("batch_id", F.lit(0).cast("bigint"))
    wt.write_batch(batch, path, 0, now=T0)
    wt.compact(spark, path, into)
    assert sorted(r.change_id for r in wt.read_warehouse(spark, into).collect()) == ["a", "b", "c"]
    second_day = dt.date(1970, 1, 1) + dt.timedelta(days=20001)
    picked = wt.read_snapshot(spark, into, first_day=second_day)
    assert [r.change_id for r in picked.collect()] == ["b"]
    assert "PushedFilters: [IsNotNull(event_date)" in picked._jdf.queryExecution().executedPlan().toString()
