"""A uniform shuffle into shards of exact size.

Rows are dealt into about sqrt(n) groups.  A matrix drawn from the multivariate
hypergeometric distribution says how many rows of each group go to each shard, as
if one uniform permutation of all rows had been cut into shards.  Each group is
permuted and dealt out by its line of the matrix, then each shard is permuted.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.tables import listed, stored


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many good ones are among ``drawn`` out of ``good`` and ``bad``, for numbers of any size.

    Inverts the distribution around its peak; what lies 12 standard deviations off is
    less likely than a double can tell from nothing.
    """
    low, high, total = max(0, drawn - bad), min(good, drawn), good + bad
    if low == high:
        return low
    peak = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    width = 20 + int(12 * math.sqrt(drawn * (good / total) * (bad / total)))
    up = np.arange(peak, min(high, peak + width), dtype=np.float64)
    down = np.arange(peak, max(low, peak - width), -1, dtype=np.float64)
    above = np.cumprod((good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1)))
    below = np.cumprod(down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1)))
    chances = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return peak - len(below) + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(groups: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows of each group that go to each shard; lines add up to ``groups``, columns to equal shard sizes."""
    rng, total = np.random.default_rng(seed), sum(groups)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    lines = []
    for count in groups:
        line, left, others = [], count, int(room.sum())
        for own in room.tolist():
            others -= own
            line.append(hypergeometric(rng, own, others, left))
            left -= line[-1]
        room = room - line
        lines.append(line)
    return np.array(lines, dtype=np.int64).reshape(-1, shards)


def _uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends on the seed and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int = 8, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless place in it, from 0).

    Shard sizes differ by one row at most.  ``keys`` identify a row; rows with equal
    keys are interchangeable.  The result depends on the rows and the seed, not on
    their order or partitioning.  All columns are carried along, so select the ones
    needed first; columns ``shard`` and ``slot`` of the input are replaced.  An empty table
    stays empty.
    """
    total = rows.count()
    groups = max(1, math.isqrt(total))
    dealt = rows.drop("shard", "slot").withColumn("__group", F.floor(_uniform(seed, *keys) * groups).cast("int"))
    sizes = {r["__group"]: r["count"] for r in dealt.groupBy("__group").count().collect()}
    matrix = communication_matrix([sizes.get(g, 0) for g in range(groups)], shards, seed)
    lines = listed(rows.sparkSession, enumerate(matrix.cumsum(axis=1).tolist()), "__group int, __ends array<bigint>")

    local = Window.partitionBy("__group").orderBy(F.xxhash64(F.lit(seed + 1), *keys), *keys)
    sent = dealt.withColumn("__place", F.row_number().over(local) - 1).join(lines, "__group")
    shard = F.size(F.filter("__ends", lambda end: end <= F.col("__place")))
    sent = sent.withColumn("shard", shard).withColumn("__part", F.floor(_uniform(seed + 2, *keys) * groups).cast("int")).drop("__group", "__place", "__ends")
    sent = stored(sent, "shards")

    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sent.groupBy("shard", "__part").count().select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    again = Window.partitionBy("shard", "__part").orderBy(F.xxhash64(F.lit(seed + 3), *keys), *keys)
    placed = sent.withColumn("slot", F.row_number().over(again) - 1).join(parts, ["shard", "__part"])
    return placed.withColumn("slot", (F.col("slot") + F.col("__first")).cast("bigint")).drop("__part", "__first")
