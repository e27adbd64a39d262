"""Totals of the warehouse table, kept up to date by its loader.

Beside the table lie two small tables, with one folder per load:

* ``_totals/orders``: what each stage batch added to the figures, per order;
* ``_totals/figures``: the table's figures right after each stage batch.

A load changes the figures by what its rows bring, less what the rows that they replace
had brought.  So it looks up the stored rows of its own change ids only, and a report
reads one row however large the table is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.operators.warehouse import WINNER_ORDER
from changelake.schemas import OP_CODES
from changelake.sources.warehouse_table import FIRST_BASE, LOADED_BATCH, read_versions, resolved, write_base, write_batch
from changelake.streaming import write_once
from changelake.workspace import finished

#: Amounts are added as decimals, so that adding one and taking it back leaves nothing behind.
MONEY = "decimal(38,9)"
#: Amounts from here on are added apart, as doubles: the decimal has no room for their sum.
LARGE = 1e18
#: What is added up: each figure's type.
SUMS = {"inserted": "bigint", "replaced": "bigint", "total_events": "bigint", **dict.fromkeys(OP_CODES, "bigint"), "unpriced_events": "bigint", "money": MONEY, "large": "double"}
CONTENT = ["order_id", "op", "amount"]


def _folder(path: str, table: str, load: int | str) -> str:
    return f"{path}/_totals/{table}/load={load}"


def _stored(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """The rows of all loads whose totals are complete; None before there are any."""
    loads = [name.split("=")[1] for name in finished(spark, _folder(path, "figures", "*"))]
    return spark.read.parquet(*(_folder(path, table, load) for load in loads)) if loads else None


def _added(sign: Column) -> list[Column]:
    """What a row of ``CONTENT`` adds to the table's figures, or takes back if ``sign`` is -1."""
    size = F.abs("amount")
    priced = F.coalesce(size < F.lit(float("inf")), F.lit(False))
    values = {"total_events": sign, "unpriced_events": F.when(priced, 0).otherwise(sign)}
    values |= {code: F.when(F.col("op") == code, sign).otherwise(0) for code in OP_CODES}
    values["money"] = F.when(priced & (size < LARGE), F.col("amount").cast(MONEY) * sign).otherwise(0)
    values["large"] = F.when(priced & (size >= LARGE), F.col("amount") * sign).otherwise(0)
    return [value.cast(SUMS[name]).alias(name) for name, value in values.items()]


def _typed(name: str, value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(SUMS[name]).alias(name)


def _sums() -> list[Column]:
    return [_typed(name, F.sum(name)) for name in SUMS]


def _load_changes(fresh: DataFrame, path: str) -> DataFrame:
    """What each stage batch of a load adds to the figures, per order.

    The copies of one change id follow each other from batch to batch, after the row that
    the table holds now; each takes back what the copy before it had brought.
    """
    winner = F.max(F.struct(*WINNER_ORDER[1:])).alias("w")
    new = fresh.groupBy("change_id", "batch_id").agg(winner).select("change_id", "batch_id", *[f"w.{c}" for c in CONTENT], F.lit(1).alias("new"))
    older = read_versions(fresh.sparkSession, path).join(fresh.select("change_id").distinct(), "change_id", "left_semi")
    held = resolved(older).select("change_id", F.col(LOADED_BATCH).alias("batch_id"), *CONTENT, F.lit(0).alias("new"))
    history = Window.partitionBy("change_id").orderBy("new", "batch_id")
    steps = new.unionByName(held).withColumn("before", F.lag(F.struct(*CONTENT)).over(history)).where("new = 1")
    inserted = F.col("before").isNull()

    def row(sign: int, counted: Column, content: str) -> Column:
        counts = [F.when(test, counted).otherwise(0).cast("bigint").alias(name) for name, test in (("inserted", inserted), ("replaced", ~inserted))]
        return F.struct(F.lit(sign).alias("sign"), *counts, *[F.col(f"{content}{c}").alias(c) for c in CONTENT])

    brought, taken = row(1, F.lit(1), ""), row(-1, F.lit(0), "before.")
    rows = steps.select("batch_id", F.when(inserted, F.array(brought)).otherwise(F.array(brought, taken)).alias("rows")).select("batch_id", F.inline("rows"))
    return rows.select("batch_id", "order_id", "inserted", "replaced", *_added(F.col("sign"))).groupBy("batch_id", "order_id").agg(*_sums())


def _figures(changes: DataFrame, batches: DataFrame, orders: DataFrame | None, last: DataFrame | None) -> DataFrame:
    """The table's figures after each of ``batches``, going on from the ``last`` stored ones.

    An order counts while it has rows, so its own running count tells when it came or went.
    """
    by_order = changes.select("batch_id", "order_id", "total_events")
    if orders is not None:
        met = orders.join(by_order.select("order_id").distinct(), "order_id", "left_semi")
        before = met.groupBy("order_id").agg(F.sum("total_events").alias("total_events"))
        by_order = by_order.unionByName(before.withColumn("batch_id", F.lit(None).cast("bigint")))
    after = F.sum("total_events").over(Window.partitionBy("order_id").orderBy("batch_id"))
    came = (after > 0).cast("bigint") - (after - F.col("total_events") > 0).cast("bigint")
    arrivals = by_order.select("batch_id", came.alias("came")).where("batch_id is not null").groupBy("batch_id").agg(F.sum("came").alias("unique_orders"))
    rows = batches.join(changes.groupBy("batch_id").agg(*_sums()), "batch_id", "left").join(arrivals, "batch_id", "left")
    if last is not None:
        rows = rows.unionByName(last)
    upto = Window.orderBy("batch_id")
    own = ["inserted", "replaced"]
    running = [_typed(name, F.sum(name).over(upto)) for name in SUMS if name not in own]
    return rows.select("batch_id", *(_typed(name, F.col(name)) for name in own), *running, F.coalesce(F.sum("unique_orders").over(upto), F.lit(0)).alias("unique_orders"))


def _write(changes: DataFrame, batches: DataFrame, path: str, load: int) -> None:
    spark = changes.sparkSession
    figures = _stored(spark, path, "figures")
    last = figures.orderBy(F.desc("batch_id")).limit(1) if figures else None
    orders = _stored(spark, path, "orders")
    write_once(changes, _folder(path, "orders", load), ["batch_id", "order_id"])
    written = spark.read.parquet(_folder(path, "orders", load))
    new = _figures(written, batches, orders, last).join(batches, "batch_id", "left_semi")
    write_once(new.coalesce(1), _folder(path, "figures", load), ["batch_id"])


def start_with_totals(rows: DataFrame, path: str) -> None:
    """Start a table from existing warehouse rows, and its totals; the rows count as batch -1."""
    write_base(rows, path)
    spark = rows.sparkSession
    if _stored(spark, path, "figures") is not None:
        return
    one, first = F.lit(1), F.lit(FIRST_BASE).cast("bigint")
    counted = resolved(read_versions(spark, path)).select("order_id", one.alias("inserted"), F.lit(0).alias("replaced"), *_added(one))
    changes = counted.groupBy(first.alias("batch_id"), "order_id").agg(*_sums())
    _write(changes, spark.range(1).select(first.alias("batch_id")), path, FIRST_BASE)


def load_with_totals(committed: DataFrame, batches: DataFrame, path: str, load: int, now: dt.datetime | None = None) -> bool:
    """Load stage rows like ``write_batch``, and bring the totals up to date; False for a replay.

    ``batches`` lists the load's ``batch_id`` values, also those without rows.  Batches load
    in rising order; those at or below the last one that the totals know are replays and
    change no figure.  The totals are written before the rows, from the table as it was: a
    run that stopped between the two goes on with the rows.
    """
    figures = _stored(committed.sparkSession, path, "figures")
    known = figures.agg(F.max("batch_id")).first()[0] if figures else None
    is_new = F.col("batch_id") > known if known is not None else F.lit(True)
    fresh = batches.select("batch_id").distinct().where(is_new)
    if not fresh.isEmpty():
        _write(_load_changes(committed.where(is_new), path), fresh, path, load)
    return write_batch(committed, path, load, now)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The table's figures after each loaded batch; the one with the greatest ``batch_id`` holds now.

    ``total_events``, the rows per op code, ``unique_orders``, the sum of finite amounts and
    the ``unpriced_events`` without one equal a full count of the table at that moment.
    """
    names = {"I": "inserts", "U": "updates", "R": "replaces", "D": "deletes"}
    amount = (F.col("money").cast("double") + F.col("large")).alias("finite_amount")
    counts = [F.col(code).alias(names[code]) for code in OP_CODES]
    return _stored(spark, path, "figures").select("batch_id", "inserted", "replaced", "total_events", *counts, "unique_orders", amount, "unpriced_events")
