"""Stage and load jobs against their SQL statements, on the regular and the odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changelake.plans import job_sql
from changelake.plans import stage_reports as s
from tests.compare import assert_same
from tests.conftest import data_root

NOW = dt.datetime(2026, 4, 1, 12, 0, 0)


@pytest.mark.parametrize("name", ["uncommitted_stage_files", "duplicate_change_ids", "maintained_totals"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_job_sql(spark, name, folder):
    root = f"{data_root()}/{folder}"
    job = getattr(s, f"{name}_report")
    assert_same(job(spark, root), root, job_sql(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_around_a_compaction(spark, folder):
    root = f"{data_root()}/{folder}"
    table = s.load_after_compaction_report(spark, root)
    assert_same(table.withColumn("loaded_at", F.when(F.col("loaded_batch").isNull(), F.col("loaded_at"))), root, job_sql("load_after_compaction_rows"))
