"""Plan checks: native expressions only, one envelope parse, pruned scans."""

from changelake.plans import capture_reports, topic_reports, warehouse_reports
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_plan_has_no_python_and_parses_once(spark):
    plan = _plan(topic_reports.enrich_events_report(spark, f"{data_root()}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json(ArrayType(StructType(StructField(change_id") == 1


def test_capture_plan_parses_each_line_once(spark):
    plan = _plan(capture_reports.payload_defaults_report(spark, f"{data_root()}/sf0.001"))
    assert "Python" not in plan
    assert plan.count("from_json(ArrayType(StructType(StructField(operationType") == 1


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(warehouse_reports.totals_report(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<order_id:string,amount:double>" in plan


def test_positioned_rows_push_the_null_test_to_the_scan(spark):
    plan = _plan(warehouse_reports.latest_state_report(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(evt_ts)]" in plan
