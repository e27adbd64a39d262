"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored

#: Largest mean drawn at once; a larger one is the sum of several draws.
LARGEST_MEAN = 64.0


def _distribution(mean: Column) -> Column:
    """Poisson probabilities of 0, of at most 1, of at most 2, ... until they reach 1."""
    first = F.exp(-mean)
    start = F.struct(first.alias("one"), F.array(first).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        one = state["one"] * mean / k
        return F.struct(one.alias("one"), F.array_append(state["sums"], F.element_at(state["sums"], -1) + one).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int")), start, step, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, source_column: str, weights: dict[str, float] | None, flatten: float, epochs: float) -> DataFrame:
    """Mean copies per document of each source, for a mixture of ``epochs`` times the input's rows."""
    sizes = stored(docs.groupBy(F.col(source_column).cast("string").alias("__source")).agg(F.count("*").alias("docs")), "sources")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("docs", F.lit(float(flatten))))
    else:
        listed = F.from_json(F.lit(json.dumps(weights)), "map<string,double>")
        weighted = sizes.withColumn("weight", F.greatest(F.coalesce(listed[F.coalesce("__source", F.lit(""))], F.lit(0.0)), F.lit(0.0)))
    total = weighted.agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")).first()
    rows = epochs * total["docs"] / total["weight"] if total["weight"] else 0.0
    rated = weighted.withColumn("rate", F.col("weight") * rows / F.col("docs"))
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    return rated.select("__source", "rate", draws.alias("__draws"), _distribution(F.col("rate") / draws).alias("__sums"))


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", weights: dict[str, float] | None = None, flatten: float = 0.5, epochs: float = 1.0, seed: int = 1
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order.

    ``weights`` maps sources to shares of the output's documents (a missing source
    gets none); without it a source of n documents weighs n to the power ``flatten``.
    Each document's number of copies is drawn from a Poisson distribution whose mean
    is its source's repetition rate, by inverting it at a hash of the id, so a rerun
    draws the same.  Returns the input's columns and ``copy`` (from 1).  Rows are
    dealt to partitions by hash and sorted by hash within them.  A null source is a
    source of its own (weighted under the name ``""``).  Rows that repeat an id repeat its
    draw; rows without an id are drawn by a hash of all their columns.  A column ``copy`` of
    the input is replaced.
    """
    rates = stored(repetition_rates(docs, source_column, weights, flatten, epochs), "rates")
    # Hashes pass over nulls, so this changes nothing for rows that have an id.
    content = F.when(F.col(id_column).isNull(), F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind)))
    joined = docs.withColumn("__content", content).join(rates, F.col(source_column).cast("string").eqNullSafe(F.col("__source")))

    def draw(k: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), k, F.col(id_column), F.col("__content")), 11) / F.lit(float(2**53))
        return F.size(F.filter("__sums", lambda below: below <= chance))

    copies = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("__draws")), draw), F.lit(0), lambda total, one: total + one)
    repeated = joined.withColumn("__copies", copies).where("__copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    shuffled = repeated.withColumn("__order", F.xxhash64(F.lit(seed + 1), id_column, "copy", "__content")).repartition("__order").sortWithinPartitions("__order")
    return shuffled.select(*(c for c in docs.columns if c != "copy"), "copy")
