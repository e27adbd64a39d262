"""Properties checked on generated input.  All generated rows are made up for the tests."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from changelake.operators import ingest, reports
from changelake.schemas import WAREHOUSE

NUMBER_ALPHABET = "0123456789+-._eE infINFaNdxX,"


def _python_float(text):
    try:
        return float(text)
    except ValueError:
        return None


def _changes(draw_rows):
    rows = []
    for i, (order, t, s, amount) in enumerate(draw_rows):
        evt = None if t is None else f"Timestamp({t}, {s})"
        rows.append((f"c{i:04d}", "U" if i % 3 else "D", f"o{order}", amount, False, evt, None, None))
    return rows


change_rows = st.lists(
    st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(1, 30)), st.integers(0, 12), st.floats(0, 2000)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(change_rows, st.randoms())
def test_latest_state_ignores_redelivery_and_order(spark, drawn, rnd):
    rows = _changes(drawn)
    shuffled = rows + [rnd.choice(rows) for _ in range(len(rows) // 2)]
    rnd.shuffle(shuffled)
    once = reports.latest_state(spark.createDataFrame(rows, WAREHOUSE)).collect()
    again = reports.latest_state(spark.createDataFrame(shuffled, WAREHOUSE)).collect()
    assert sorted(once) == sorted(again)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.sampled_from(["", "null", "[1]", "{}", "{", "x", '{"op": "U"}']),
            st.builds(
                lambda c, o, op: '{"change_id": %s, "order_id": %s, "op": %s}' % (c, o, op),
                st.sampled_from(['"a"', "7", "null"]),
                st.sampled_from(['"o"', '""', "null"]),
                st.sampled_from(['"I"', '"u"', '"X"', "null", '"D"']),
            ),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_valid_and_rejected_partition_the_input(spark, values):
    df = spark.createDataFrame([(v.encode(), i) for i, v in enumerate(values)], "value binary, offset long")
    parsed = ingest.parse_envelope(df)
    valid = {r.offset for r in ingest.valid_events(parsed).select("offset").collect()}
    rejected = {r.offset for r in ingest.rejected_events(parsed).select("offset").collect()}
    assert valid.isdisjoint(rejected)
    assert valid | rejected == set(range(len(values)))


