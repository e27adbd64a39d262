"""The warehouse split into storage tiers by how long orders have been at rest.

Each tier has a folder of its own (``tier=hot``, ``tier=warm``, ``tier=cold``), which can be
given a storage class of its own.  A run writes only the rows that enter a tier, into the
folder ``run=N`` there, and then the list of the orders that left one.  That list comes
last and makes the run count, so a run that stopped halfway changes nothing for readers.
Rows that moved away stay on disk until their folder is rewritten; readers leave them out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from changelake.operators.reports import with_position
from changelake.schemas import WAREHOUSE, WAREHOUSE_COLUMNS
from changelake.workspace import finished, folders

TIERED = StructType([*WAREHOUSE.fields, StructField("tier", StringType()), StructField("run", IntegerType())])
LEFT = "order_id string, tier string, left_in int"
#: Folder of the lists of orders that left a tier; readers of the table skip its name.
MOVES = "_moves"
#: Parts that a busy order's rows are spread over.
ORDER_PARTS = 64


def with_tier(rows: DataFrame, warm_after: dt.timedelta, cold_after: dt.timedelta, now: dt.datetime | None = None) -> DataFrame:
    """Add ``new_tier``, the same for all rows of an order: 'cold' or 'warm' once it has rested that long, else 'hot'.

    An order rests since its greatest event time; without any it is hot.  ``now`` is the
    greatest event time of all rows by default.  Rows without an order id are one order.
    """
    names = rows.columns
    part = F.pmod(F.xxhash64("change_id"), F.lit(ORDER_PARTS))
    rows = rows.withColumn("__part", part).withColumn("__order", F.struct("order_id"))
    dated = with_position(rows.select("__order", "__part", "evt_ts"))
    if now is None:
        now_seconds = F.lit(dated.agg(F.unix_micros(F.max("event_time")).alias("m")).first().m)
    else:
        now_seconds = F.unix_micros(F.lit(now).cast("timestamp"))
    # Few rows for each order reach the window, and a busy order's rows meet them in many tasks.
    parts = dated.groupBy("__order", "__part").agg(F.max("event_time").alias("last"))
    rest = now_seconds - F.unix_micros(F.max("last").over(Window.partitionBy("__order")))

    def micros(span: dt.timedelta) -> int:
        return span // dt.timedelta(microseconds=1)

    tier = F.when(rest >= micros(cold_after), F.lit("cold")).when(rest >= micros(warm_after), F.lit("warm")).otherwise(F.lit("hot"))
    return rows.join(parts.select("__order", "__part", tier.alias("new_tier")), ["__order", "__part"]).select(*names, "new_tier")


def read_tiers(spark: SparkSession, path: str) -> DataFrame:
    """The three tiers as one table: the warehouse's columns and ``tier``."""
    runs = [int(name.split("=")[1]) for name in finished(spark, f"{path}/{MOVES}/run=*")]
    if not runs:
        return spark.createDataFrame([], TIERED).drop("run")
    rows = spark.read.schema(TIERED).parquet(path).where(F.col("run").isin(runs))
    left = spark.read.schema(LEFT).parquet(*(f"{path}/{MOVES}/run={n}" for n in runs)).alias("l")
    gone = F.expr("l.tier = r.tier and l.order_id <=> r.order_id and l.left_in > r.run")
    return rows.alias("r").join(left, gone, "left_anti").drop("run")


def settle_tiers(
    spark: SparkSession,
    path: str,
    added: DataFrame | None = None,
    now: dt.datetime | None = None,
    warm_after: dt.timedelta = dt.timedelta(days=7),
    cold_after: dt.timedelta = dt.timedelta(days=21),
) -> None:
    """Bring every order's rows into the tier where they belong now, with rows ``added`` that the table does not hold yet.

    Only new rows and those of orders that change their tier are written.  Run it from one place at a time.
    """
    rows = read_tiers(spark, path)
    if added is not None:
        rows = rows.unionByName(added.select(*WAREHOUSE_COLUMNS, F.lit(None).cast("string").alias("tier")))
    moving = with_tier(rows, warm_after, cold_after, now).where("not tier <=> new_tier")
    taken = [*folders(spark, f"{path}/tier=*/run=*"), *folders(spark, f"{path}/{MOVES}/run=*")]
    run = max([int(name.split("=")[1]) for name in taken], default=-1) + 1
    entering = moving.select(*WAREHOUSE_COLUMNS, F.col("new_tier").alias("tier"), F.lit(run).alias("run"))
    entering.write.mode("append").partitionBy("tier", "run").parquet(path)
    left = moving.where("tier is not null").select("order_id", "tier", F.lit(run).alias("left_in")).distinct()
    left.write.parquet(f"{path}/{MOVES}/run={run}")
