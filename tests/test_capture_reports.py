"""Capture jobs against their SQL statements, on the regular and the odd tables."""

import json

import pytest
from pyspark.sql import functions as F

from changelake.operators.capture import change_rows, to_envelope
from changelake.plans import capture_reports as c

JOBS = {
    "change_source": c.change_source_report,
    "normalize_op": c.normalize_op_report,
    "build_envelope": c.build_envelope_report,
    "change_op_mix": c.change_op_mix_report,
    "resume_after": c.resume_after_report,
    "consumer_lag": c.consumer_lag_report,
}


def _as_number(text):
    try:
        return ("num", round(float(text), 6))
    except (TypeError, ValueError):
        return ("str", text)


def test_encoded_values_round_trip(spark, odd):
    """Each value parses back to the envelope it was made from; the key is the order id."""
    envelopes = c._envelopes(spark, odd)
    rows = c.encode_records_report(spark, odd).collect()
    env = envelopes.select("change_id", "op", "order_id", "evt_ts", "document_state", *c.PAYLOAD_COLUMNS).collect()
    assert len(rows) == len(env)
    for rec, e in zip(rows, env):
        value = json.loads(rec.value_text)
        assert rec.key_text == (e.order_id or None)
        assert [value["change_id"], value["op"], value["order_id"], value["evt_ts"]] == [e.change_id, e.op, e.order_id, e.evt_ts]
        if e.document_state == "null":
            assert value.get("payload") is None
        else:
            assert value["payload"] == {k[2:]: getattr(e, k) for k in c.PAYLOAD_COLUMNS}


def test_a_field_of_another_type_is_null_and_the_change_stays(spark):
    """Lines made up for the test: one nested field each has an unexpected type."""
    usual = {"_id": {"_data": "t"}, "operationType": "insert", "documentKey": {"_id": {"$oid": "k"}}, "clusterTime": {"$timestamp": {"t": 5, "i": 1}}, "fullDocument": {"amount": 2}}
    odd_fields = [{}, {"_id": "t"}, {"documentKey": "k"}, {"clusterTime": 5}, {"clusterTime": {"$timestamp": 5}}, {"fullDocument": [1]}, {"_corrupt_record": "x"}]
    docs = spark.createDataFrame([(i, json.dumps(usual | odd)) for i, odd in enumerate(odd_fields)], "n int, doc string")
    got = [(r.malformed, r.token, r.document_id, r.cluster_t, r.document_state) for r in change_rows(docs).orderBy("n").collect()]
    whole = (False, "t", "k", 5, "object")
    assert got == [whole, (False, None, *whole[2:]), (*whole[:2], None, *whole[3:]), (*whole[:3], None, "object"), (*whole[:3], None, "object"), (*whole[:4], "null"), whole]
    assert to_envelope(change_rows(docs)).count() == len(odd_fields)


@pytest.mark.parametrize("ending", ["]", "] more", " more", "{}", ",{}", "}", ',{"operationType":"1"}]'])
def test_an_object_ends_where_its_line_ends(spark, ending):
    docs = spark.createDataFrame([('{"operationType":"insert"}' + ending,)], "doc string")
    row = change_rows(docs).first()
    assert row.malformed and row.operation_type is None and row.document_state is None
