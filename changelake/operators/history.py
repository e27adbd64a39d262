"""Per-order change history: versions, per-key placement and ordering checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.operators.ordering import (
    DEFAULT_BUCKET_SECONDS,
    next_value,
    prior_max,
    time_bucket,
)
from changelake.operators.reports import positioned, with_position

# Offsets per bucket when scanning one topic partition in offset order.
DEFAULT_OFFSET_BUCKET = 100_000


def version_intervals(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each change is its order's state from its event time to the next change's.

    Rows without a position are left out.  Versions of an order are ranked by
    position, ties by change id; ``valid_to`` is the next version's event time
    (NULL for the current one).  A delete is a version like any other.
    """
    rows = positioned(df)
    nxt = next_value(
        rows,
        keys=["order_id"],
        order=[F.col("event_time"), F.col("seq"), F.col("change_id")],
        bucket=time_bucket(F.col("event_time"), bucket_seconds),
        value=F.col("event_time"),
        name="valid_to",
    )
    return nxt.select(
        "order_id",
        "change_id",
        "op",
        "amount",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to_is_last").alias("is_current"),
    )


def order_by_key(df: DataFrame, partitions: int) -> DataFrame:
    """Place each order's rows in one of ``partitions`` partitions, in position order.

    Rows of one order are contiguous inside their partition and ranked from 1 by
    position, ties by change id, NULL positions last.  This is the placement a
    keyed topic gives, so an order's share of rows decides its partition's size
    by design.  The ranking window reuses the hash partitioning and the sort,
    so the whole operator is a single shuffle.
    """
    rows = with_position(df)
    order = [
        F.col("order_id"),
        F.col("event_time").asc_nulls_last(),
        F.col("seq").asc_nulls_last(),
        F.col("change_id").asc(),
    ]
    placed = rows.repartition(partitions, "order_id").sortWithinPartitions(*order)
    w = Window.partitionBy("order_id").orderBy(*order[1:])
    return placed.withColumn("rank_in_order", F.row_number().over(w).cast("bigint"))


def sequence_violations(valid: DataFrame, offset_bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Records that arrived after a record of the same order with a later position.

    Within each (partition, order_id) in offset order, a record violates when an
    earlier record has a strictly greater position; ``behind_sec`` is that
    greatest earlier event time minus this one, in whole seconds.  The running
    maximum is computed in two levels over offset ranges, so a busy order is
    spread over many tasks.
    """
    rows = positioned(valid).withColumn("_pos", F.struct("event_time", "seq"))
    scanned = prior_max(
        rows,
        keys=["partition", "order_id"],
        order=[F.col("offset")],
        bucket=F.floor(F.col("offset") / F.lit(offset_bucket)).cast("bigint"),
        value=F.col("_pos"),
        name="_prior",
    )
    return scanned.filter(F.col("_prior") > F.col("_pos")).select(
        "partition",
        "offset",
        "order_id",
        "change_id",
        (F.unix_seconds(F.col("_prior.event_time")) - F.unix_seconds(F.col("event_time"))).alias("behind_sec"),
    )
