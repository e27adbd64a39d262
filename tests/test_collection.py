"""Order documents restored from their changes, snapshots, completion times and data quality."""

import json

import pytest

from changelake.plans import capture_reports, job_sql, warehouse_reports
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_documents(spark, folder):
    root = f"{data_root()}/{folder}"
    restored = capture_reports.restore_orders_report(spark, root)
    assert_same(restored.drop("document"), root, job_sql("restore_orders_rows"))
    documents = {r.document_id: json.loads(r.document) for r in restored.collect()}
    lines = [json.loads(line) for (line,) in duckdb_rows(root, "SELECT doc FROM change_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'")]
    known = {json.dumps(line["fullDocument"], sort_keys=True) for line in lines if isinstance(line.get("fullDocument"), dict)}
    assert documents and all(json.dumps(d, sort_keys=True) in known for d in documents.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [("warehouse_quality_report", warehouse_reports.warehouse_quality_report)])
def test_matches_job_sql(spark, folder, name, job):
    root = f"{data_root()}/{folder}"
    assert_same(job(spark, root), root, job_sql(name))
