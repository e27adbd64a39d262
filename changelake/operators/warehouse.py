"""Loading: committed stage rows to the warehouse, one row per change id.

The winner for a change id is chosen with ``max(struct(...))``: the greatest
batch, then processed time, then amount (NULL lowest, NaN above every number),
then event-time text (NULL lowest).  ``max`` combines partially on every task,
so redelivered changes are reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.schemas import STAGE_COLUMNS, WAREHOUSE_COLUMNS

# Columns deciding which copy of a change wins, in priority order; the rest
# only make the choice deterministic between copies that tie on these.
WINNER_ORDER = ["batch_id", "processed_at", "amount", "evt_ts", "op", "order_id", "is_high_value"]


def load_stamp(now: dt.datetime | None = None) -> Column:
    """The load time: the current time of the write, or a given one."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def committed_rows(stage_rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Stage rows whose file the commit log lists, each with that file's ``batch_id``."""
    return stage_rows.join(commits.select("stage_file", "batch_id"), "stage_file", "inner")


def uncommitted_files(stage_rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Stage files absent from the commit log: size, processed-time span and how many of
    their change ids a committed file also holds."""
    stray = stage_rows.join(commits.select("stage_file"), "stage_file", "left_anti")
    per_file = stray.groupBy("stage_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("processed_at").alias("first_processed"),
        F.max("processed_at").alias("last_processed"),
    )
    committed_ids = committed_rows(stage_rows, commits).select("change_id")
    known = (
        stray.select("stage_file", "change_id")
        .distinct()
        .join(committed_ids, "change_id", "left_semi")
        .groupBy("stage_file")
        .agg(F.count(F.lit(1)).cast("bigint").alias("known_elsewhere"))
    )
    return per_file.join(known, "stage_file", "left").select(
        "stage_file",
        "rows",
        "first_processed",
        "last_processed",
        F.coalesce(F.col("known_elsewhere"), F.lit(0)).cast("bigint").alias("known_elsewhere"),
    )


def duplicate_changes(committed: DataFrame) -> DataFrame:
    """Change ids the committed stage holds more than once, and whether the copies disagree.

    Copies disagree when they differ in op, order id, amount or event-time text
    (NULL equals NULL, NaN equals NaN).  Rows are shuffled once by change id;
    the per-batch and per-change aggregations both run on that partitioning,
    which replaces an exact distinct count of batches.
    """
    content = F.struct("op", "order_id", "amount", "evt_ts")
    per_batch = committed.repartition("change_id").groupBy("change_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(content).alias("lo"), F.max(content).alias("hi")
    )
    per_change = per_batch.groupBy("change_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_change.filter(F.col("copies") >= 2).select(
        "change_id", "copies", "batches", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting")
    )


def latest_per_change(rows: DataFrame) -> DataFrame:
    """One row per change id, the winner by ``WINNER_ORDER``; stage columns plus ``batch_id``."""
    best = rows.groupBy("change_id").agg(F.max(F.struct(*WINNER_ORDER)).alias("w"))
    return best.select("change_id", *[F.col(f"w.{c}").alias(c) for c in WINNER_ORDER])


def stamp_loaded(rows: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Set ``loaded_at`` to the time of this write (or ``now``), as an insert or replace does."""
    return rows.withColumn("loaded_at", load_stamp(now))


def load_rows(committed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Warehouse rows of a load: the winner of each change id, stamped with the load time."""
    return stamp_loaded(latest_per_change(committed), now).select(*WAREHOUSE_COLUMNS)


def upsert(table: DataFrame, batch_rows: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Insert new change ids and replace existing ones whole; untouched rows keep every value."""
    loaded = load_rows(batch_rows, now)
    kept = table.select(*WAREHOUSE_COLUMNS).join(loaded.select("change_id"), "change_id", "left_anti")
    return kept.unionByName(loaded)


def stage_projection(df: DataFrame) -> DataFrame:
    """The seven stage columns."""
    return df.select(*STAGE_COLUMNS)
