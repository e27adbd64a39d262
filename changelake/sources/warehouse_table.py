"""The warehouse table on plain Parquet, unique on change id.

Parquet has no key index and no MERGE, so the table is a set of load batches:

* each load writes its resolved rows (one per change id) into its own folder
  ``load_batch=N``; Spark's marker file says that the folder is complete, and
  readers leave out folders without it;
* every row keeps the number of the batch that brought it; a read keeps, for each
  change id, the row of the greatest batch (one partial aggregation), so the order
  in which folders were written does not matter;
* ``compact`` resolves the batches loaded so far into one base batch, with a negative
  number, in order of their UTC event date, so a report over a date range skips the
  files outside it.  Beside it lies the list of the batches it holds.  Readers take the
  newest complete base and the batches that it does not hold.

A batch that the table holds, in its own folder or in a base, is not written again, so
a replay keeps the original load times.  Folders that a base has replaced are never
deleted here: a query may still read them.  They can be removed once none does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from changelake.operators.reports import with_position
from changelake.operators.warehouse import latest_per_change, stamp_loaded
from changelake.schemas import WAREHOUSE, WAREHOUSE_COLUMNS
from changelake.workspace import finished, folders, is_complete

LOAD_BATCH = "load_batch"
#: The batch that brought a row; NULL for rows that a table started with.
LOADED_BATCH = "loaded_batch"
STORED = StructType([*WAREHOUSE.fields, StructField(LOADED_BATCH, LongType()), StructField(LOAD_BATCH, LongType())])
#: Folder of the lists of batches that the bases hold; readers of the table skip its name.
HELD = "_held"
FIRST_BASE = -1

Ranges = list[tuple[int, int]]


def joined_ranges(ranges: Iterable[tuple[int, int]]) -> Ranges:
    """The same whole numbers in as few ranges (first, last) as possible."""
    found: Ranges = []
    for first, last in sorted(ranges):
        if found and first <= found[-1][1] + 1:
            found[-1] = (found[-1][0], max(found[-1][1], last))
        else:
            found.append((first, last))
    return found


@dataclass(frozen=True)
class Contents:
    """What readers of a table see: its newest base, the batches in it, and those beside it."""

    base: int | None
    held: Ranges
    beside: list[int]

    def holds(self, batch: int) -> bool:
        return batch in self.beside or any(first <= batch <= last for first, last in self.held)


def _folder(path: str, batch: int) -> str:
    return f"{path}/{LOAD_BATCH}={batch}"


def table_contents(spark: SparkSession, path: str) -> Contents:
    """The table's complete batches, from the names of its folders."""
    complete = sorted(int(name.split("=")[1]) for name in finished(spark, f"{path}/{LOAD_BATCH}=*"))
    base = complete[0] if complete and complete[0] < 0 else None
    held: Ranges = []
    if base is not None and is_complete(spark, f"{path}/{HELD}/base={base}"):
        held = [(r.first, r.last) for r in spark.read.schema("first long, last long").parquet(f"{path}/{HELD}/base={base}").collect()]
    inside = Contents(base, held, [])
    return Contents(base, held, [n for n in complete if n >= 0 and not inside.holds(n)])


def ensure_table(spark: SparkSession, path: str) -> None:
    """Create the table folder with its schema if it does not exist yet."""
    spark.createDataFrame([], STORED).write.mode("ignore").partitionBy(LOAD_BATCH).parquet(path)


def _stored(spark: SparkSession, path: str, contents: Contents) -> DataFrame:
    batches = contents.beside if contents.base is None else [contents.base, *contents.beside]
    if not batches:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", path).parquet(*(_folder(path, n) for n in batches))


def write_batch(
    committed: DataFrame,
    path: str,
    batch: int,
    now: dt.datetime | None = None,
) -> bool:
    """Upsert one load of stage rows (with ``batch_id``); returns False for a replay.

    ``batch`` numbers the load, from 0.  A load may hold the rows of several stage
    batches: each row keeps its own ``batch_id``, and the greatest one wins.
    """
    spark = committed.sparkSession
    ensure_table(spark, path)
    if table_contents(spark, path).holds(batch):
        return False
    rows = stamp_loaded(latest_per_change(committed), now)
    rows.select(*WAREHOUSE_COLUMNS, F.col("batch_id").cast("bigint").alias(LOADED_BATCH)).write.mode("append").parquet(_folder(path, batch))
    return True


def write_base(rows: DataFrame, path: str) -> bool:
    """Start a table from existing warehouse rows, which every load batch outranks."""
    ensure_table(rows.sparkSession, path)
    if is_complete(rows.sparkSession, _folder(path, FIRST_BASE)):
        return False
    rows.select(*WAREHOUSE_COLUMNS, F.lit(None).cast("bigint").alias(LOADED_BATCH)).write.mode("append").parquet(_folder(path, FIRST_BASE))
    return True


def resolved(stored: DataFrame) -> DataFrame:
    """One row per change id: the greatest batch's, and of its copies the one loaded first."""
    first_loaded = -F.unix_micros("loaded_at")
    rank = F.struct(LOADED_BATCH, "processed_at", "amount", "evt_ts", "op", "order_id", "is_high_value", first_loaded)
    kept = [c for c in [*WAREHOUSE_COLUMNS, LOADED_BATCH] if c != "change_id"]
    return stored.groupBy("change_id").agg(F.max_by(F.struct(*kept), rank).alias("r")).select("change_id", "r.*")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All rows the table stores, replaced ones included, with the batch that brought each."""
    return _stored(spark, path, table_contents(spark, path)).drop(LOAD_BATCH)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The current table with ``loaded_batch``, the batch whose row stands (NULL: none touched it)."""
    return resolved(read_versions(spark, path))


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """The current table: for each change id, the copy loaded last."""
    return read_loaded(spark, path).drop(LOADED_BATCH)


EVENT_DATE = "event_date"
SNAPSHOT = StructType([*WAREHOUSE.fields, StructField(LOADED_BATCH, LongType()), StructField(EVENT_DATE, DateType())])


def compact(spark: SparkSession, path: str, into: str | None = None, keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Resolve the batches loaded so far into one base batch, in the table itself or in a new folder ``into``.

    ``keep`` picks the rows that stay.  A replay of an earlier batch does not bring the
    others back, as the table still knows that it holds that batch.  Readers and loaders may go on meanwhile: a batch that finishes during the
    compaction stays beside the base.  Compact a table from one place at a time.
    """
    into = into or path
    contents = table_contents(spark, path)
    current = resolved(_stored(spark, path, contents))
    rows = with_position(keep(current) if keep else current)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("event_time")) / F.lit(86400)).cast("int"))
    snapshot = rows.withColumn(EVENT_DATE, day).select(*SNAPSHOT.names)
    ensure_table(spark, into)
    # Below every base so far, also those whose write never finished.
    taken = [*folders(spark, f"{into}/{LOAD_BATCH}=-*"), *folders(spark, f"{into}/{HELD}/base=-*")]
    base = min([int(name.split("=")[1]) for name in taken], default=0) - 1
    held = joined_ranges([*contents.held, *((n, n) for n in contents.beside)])
    # The list comes first: its base counts from the moment it is complete.
    spark.createDataFrame(held, "first long, last long").coalesce(1).write.parquet(f"{into}/{HELD}/base={base}")
    snapshot.repartitionByRange(EVENT_DATE, "change_id").sortWithinPartitions(EVENT_DATE).write.parquet(_folder(into, base))


def read_snapshot(
    spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """Rows of the newest compaction whose event date lies in [first_day, last_day].

    The base batch is sorted by date, so the scan skips files and row groups outside the range.
    """
    rows = spark.read.schema(SNAPSHOT).parquet(_folder(path, table_contents(spark, path).base))
    if first_day is not None:
        rows = rows.filter(F.col(EVENT_DATE) >= F.lit(first_day))
    if last_day is not None:
        rows = rows.filter(F.col(EVENT_DATE) <= F.lit(last_day))
    return rows.select(*WAREHOUSE_COLUMNS)
