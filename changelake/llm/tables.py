"""Intermediate tables in the cluster's shared folder, and tolerant column access."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.workspace import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage: work done so far survives a lost
    executor, is not repeated by later readers, and its true size is known to
    the planner when it chooses how to join it.
    """
    return written(df, new_work_dir(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def listed(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small table from values the caller holds; the planner sees how small it is."""
    names = [field.split()[0] for field in schema.split(", ")]
    values = json.dumps([dict(zip(names, row)) for row in rows])
    struct = ",".join(field.replace(" ", ":", 1) for field in schema.split(", "))
    return spark.range(1).select(F.inline(F.from_json(F.lit(values), f"array<struct<{struct}>>")))


#: Bits of the filter in ``likely_among``: 8 MB at most, whatever the number of keys.
FILTER_BITS = 1 << 26


def likely_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is in the one column of ``keys``, and a few others.

    A cheap sieve before a join: one bit per hashed key reaches every task, so most
    rows without a partner are never shuffled.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    hashed = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS))
    bits = keys.groupBy(F.bitmap_bucket_number(hashed).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(hashed)).alias("__bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "__bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns)
