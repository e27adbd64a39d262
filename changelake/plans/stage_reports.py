"""Jobs over the Parquet stage (``stage_events``) and its commit log (``stage_commits``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import warehouse
from changelake.sources.tables import read_table
from changelake.sources.warehouse_table import compact, read_loaded, read_warehouse, write_base, write_batch
from changelake.sources.warehouse_totals import load_with_totals, read_totals, start_with_totals
from changelake.workspace import new_work_dir

STAGE_TABLE = "stage_events"
COMMITS_TABLE = "stage_commits"
WAREHOUSE_TABLE = "analytics_rows"


def _committed(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.committed_rows(read_table(spark, root, STAGE_TABLE), read_table(spark, root, COMMITS_TABLE))


def uncommitted_stage_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Stage files the commit log does not list."""
    return warehouse.uncommitted_files(read_table(spark, root, STAGE_TABLE), read_table(spark, root, COMMITS_TABLE))


def duplicate_change_ids_report(spark: SparkSession, root: str) -> DataFrame:
    """Change ids held more than once by committed stage files."""
    return warehouse.duplicate_changes(_committed(spark, root))


def load_to_warehouse_report(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Load all committed stage files into a new warehouse table; return what its readers see."""
    path = new_work_dir(spark, "warehouse")
    write_batch(_committed(spark, root), path, 0, now)
    return read_warehouse(spark, path)


def _upserted(spark: SparkSession, root: str, now: dt.datetime | None) -> str:
    path = new_work_dir(spark, "warehouse")
    write_base(read_table(spark, root, WAREHOUSE_TABLE), path)
    write_batch(_committed(spark, root), path, 0, now)
    return path


def warehouse_upsert_report(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The warehouse after upserting every committed stage batch into ``analytics_rows``."""
    return read_warehouse(spark, _upserted(spark, root, now))


def compact_warehouse_report(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The upserted warehouse after its batches were resolved into one.

    Fails if a reader would see other rows than before.
    """
    path = _upserted(spark, root, now)
    before = read_warehouse(spark, path)
    compact(spark, path)
    after = read_warehouse(spark, path)
    digest = [F.count("*"), F.sum(F.xxhash64(*before.columns).cast("decimal(38,0)"))]
    if before.agg(*digest).first() != after.agg(*digest).first():
        raise RuntimeError("compaction changed what readers of the warehouse see")
    return after


def _loads(spark: SparkSession, root: str, parts: int) -> list[Column]:
    """The stage's batches in ``parts`` loads of rising ``batch_id``, as a loader takes them: a condition for each."""
    cuts = [k / parts for k in range(1, parts)]
    found = read_table(spark, root, COMMITS_TABLE).agg(F.percentile_approx("batch_id", cuts, 10000).alias("b")).first().b
    batch, bounds = F.col("batch_id"), sorted(set(found or []))
    above = [F.lit(True), *(batch > b for b in bounds)]
    return [low & high for low, high in zip(above, [*(batch <= b for b in bounds), F.lit(True)])]


def load_after_compaction_report(spark: SparkSession, root: str, loads: int = 4) -> DataFrame:
    """The warehouse after loads before and after a compaction, and a replay of them all.

    ``loaded_batch`` names the stage batch whose row stands, NULL where none touched it.
    """
    path = new_work_dir(spark, "warehouse")
    write_base(read_table(spark, root, WAREHOUSE_TABLE), path)
    rows, parts = _committed(spark, root), _loads(spark, root, loads)
    for number, part in enumerate(parts):
        write_batch(rows.where(part), path, number)
        if number == len(parts) // 2:
            compact(spark, path)
    for number, part in enumerate(parts):
        if write_batch(rows.where(part), path, number):
            raise RuntimeError(f"load {number} was written twice")
    return read_loaded(spark, path)


def maintained_totals_report(spark: SparkSession, root: str, loads: int = 3) -> DataFrame:
    """The warehouse's totals right after each stage batch, as its loader kept them."""
    path = new_work_dir(spark, "warehouse")
    start_with_totals(read_table(spark, root, WAREHOUSE_TABLE), path)
    rows, batches = _committed(spark, root), read_table(spark, root, COMMITS_TABLE)
    for number, part in enumerate(_loads(spark, root, loads)):
        load_with_totals(rows.where(part), batches.where(part), path, number)
    return read_totals(spark, path).where("batch_id >= 0")
