"""Exact percentiles without holding a group's values in one task.

Values are counted per fixed-width bucket first.  The running total of those
counts tells which buckets hold the ranks a percentile needs, and only the
values of these few buckets are counted one by one.  Both passes combine counts
before they shuffle, so a group that holds most rows moves no more data than a
small one.  Buckets depend on the values alone: computing a step again, after a
lost executor or without a reused shuffle, gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: str, value: str, fractions: Sequence[float], width: float = 1.0) -> DataFrame:
    """Per ``group``: ``n`` and one column ``p<i>`` per fraction, by linear interpolation.

    For fraction p over n sorted values the result is the value at 0-based
    rank p*(n-1), interpolated between its neighbours.  NULL values are ignored
    and groups without values are absent; values must be finite.  ``width`` is
    the bucket width: the distinct values within one bucket are ordered in one
    task (latencies in seconds with microseconds have a million at most).  Groups are
    few (measures, days): the wanted buckets, two per group and fraction, reach every task.
    """
    values = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    values = values.withColumn("bucket", F.floor(F.col("v") / F.lit(width)))
    buckets = values.groupBy("g", "bucket").agg(F.count(F.lit(1)).alias("size")).selectExpr(
        "g",
        "bucket",
        "sum(size) OVER (PARTITION BY g ORDER BY bucket) AS upto",
        "size",
        "sum(size) OVER (PARTITION BY g) AS n",
    )
    wanted = []
    for i, p in enumerate(fractions):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for rank in (F.floor(pos), F.ceil(pos)):
            wanted.append(F.struct(F.lit(i).alias("i"), rank.cast("bigint").alias("rank"), pos.alias("pos")))
    start = F.col("upto") - F.col("size")
    holds = lambda w: (w["rank"] >= start) & (w["rank"] < F.col("upto"))
    targets = buckets.select("g", "bucket", "n", start.alias("start"), F.filter(F.array(*wanted), holds).alias("wanted")).filter(F.size("wanted") > 0)
    targets = F.broadcast(targets)

    counted = values.join(targets.select("g", "bucket"), ["g", "bucket"], "left_semi").groupBy("g", "bucket", "v").agg(F.count(F.lit(1)).alias("size"))
    ranked = counted.selectExpr("g", "bucket", "v", "size", "sum(size) OVER (PARTITION BY g, bucket ORDER BY v) AS upto")
    first, after = F.col("start") + F.col("upto") - F.col("size"), F.col("start") + F.col("upto")
    picked = (
        ranked.join(targets, ["g", "bucket"])
        .select("g", "n", "v", first.alias("first"), after.alias("after"), F.explode("wanted").alias("w"))
        .filter("w.rank >= first AND w.rank < after")
    )
    columns = []
    for i in range(len(fractions)):
        mine = F.col("w.i") == F.lit(i)
        low, high, pos = F.min(F.when(mine, F.col("v"))), F.max(F.when(mine, F.col("v"))), F.max(F.when(mine, F.col("w.pos")))
        columns.append((low + (high - low) * (pos - F.floor(pos))).alias(f"p{i}"))
    wide = picked.groupBy("g", "n").agg(*columns)
    return wide.select(F.col("g").alias(group), F.col("n").cast("bigint").alias("n"), *[f"p{i}" for i in range(len(fractions))])
