"""Near-duplicate vectors by a forest of random-projection trees.

Every node of a tree splits its vectors by their position along a random direction,
at the middle of those that reach it.  Vectors close to the cut go both ways, so near
neighbours rarely part.  Vectors that share a leaf are compared exactly, and what one
tree separates another keeps together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.components import connected_components
from changelake.llm.tables import stored

TREES = 6
#: Vectors that a leaf should hold, and vectors compared at once where it holds more.
LEAF_VECTORS, BLOCK_VECTORS = 256, 1024
#: Half-width of the overlap at a cut, in standard deviations of the vectors along the direction.
OVERLAP = 0.1
#: Vectors read to place the cuts; a node reached by fewer than ``LEAST_SAMPLE`` of them cuts at its ancestor's centre.
SAMPLE_VECTORS, LEAST_SAMPLE = 20_000, 32


@dataclass
class Forest:
    """Cuts of the upper nodes: direction, place and overlap by tree and node; lower nodes follow from the seed."""

    depth: int
    dimension: int
    cuts: dict[tuple[int, int], tuple[np.ndarray, float, float]] = field(default_factory=dict)

    def _direction(self, tree: int, node: int) -> np.ndarray:
        direction = np.random.default_rng((tree, node)).normal(size=self.dimension)
        return direction / np.linalg.norm(direction)

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Forest:
        forest = cls(depth, sample.shape[1])
        for tree in range(TREES):
            waiting = [(1, np.arange(len(sample)))]
            while waiting:
                node, rows = waiting.pop()
                if node >= 1 << depth or len(rows) < LEAST_SAMPLE:
                    continue
                direction = forest._direction(tree, node)
                along = sample[rows] @ direction
                cut = float(np.median(along))
                forest.cuts[tree, node] = direction, cut, OVERLAP * float(along.std())
                waiting += [(2 * node, rows[along < cut]), (2 * node + 1, rows[along >= cut])]
        return forest

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For every vector, the sorted numbers of all leaves it falls into."""
        found: list[list[int]] = [[] for _ in vectors]
        for tree in range(TREES):
            waiting = [(1, np.arange(len(vectors)))]
            while waiting:
                node, rows = waiting.pop()
                if node >= 1 << self.depth or (tree, node) not in self.cuts:
                    for row in rows:
                        found[row].append((tree << 40) + node)
                    continue
                direction, cut, overlap = self.cuts[tree, node]
                along = vectors[rows] @ direction
                below, above = rows[along < cut + overlap], rows[along >= cut - overlap]
                waiting += [(child, part) for child, part in ((2 * node, below), (2 * node + 1, above)) if len(part)]
        return [np.array(sorted(leaves), dtype=np.int64) for leaves in found]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _met_before(leaves: list[np.ndarray], others: list[np.ndarray], leaf: int) -> np.ndarray:
    """Which pairs share a leaf with a lower number, where they have been counted already."""
    earlier = np.unique(np.concatenate([x[x < leaf] for x in leaves] + [np.empty(0, dtype=np.int64)]))
    held = [np.array([np.isin(earlier, x, assume_unique=True) for x in side], dtype=np.float32).reshape(len(side), len(earlier)) for side in (leaves, others)]
    return held[0] @ held[1].T > 0


def compare_block(leaf: int, left: tuple, right: tuple | None, least: float) -> list[tuple[int, int, int]]:
    """``(id, new links, linked id)`` for each vector of a block that has a link into another, or into its own if ``right`` is None.

    A side is ids, unit vectors, weights and leaves.  Links are counted in the first
    leaf that a pair shares; the linked ids connect what the links connect.
    """
    ids, vectors, weights, leaves = left
    other_ids, other_vectors, other_weights, other_leaves = right or left
    near = vectors @ other_vectors.T >= least
    if right is None:
        np.fill_diagonal(near, False)
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if not len(rows):
        return []
    near = near[np.ix_(rows, columns)]
    new = near & ~_met_before([leaves[i] for i in rows], [other_leaves[i] for i in columns], leaf)
    found = list(zip(ids[rows].tolist(), (new @ other_weights[columns]).tolist(), other_ids[columns][near.argmax(axis=1)].tolist()))
    if right is not None:
        found += zip(other_ids[columns].tolist(), (new.T @ weights[rows]).tolist(), ids[rows][near.argmax(axis=0)].tolist())
    # One link per vector leaves components in pieces; link each piece's first vector across the remaining links.
    return found + _bridges(near, ids[rows], other_ids[columns])


def _bridges(near: np.ndarray, ids: np.ndarray, others: np.ndarray) -> list[tuple[int, int, int]]:
    """Further links, without a count, that join all that ``near`` connects."""
    waiting, bridges = np.ones(len(ids), dtype=bool), []
    reached = np.zeros(near.shape[1], dtype=bool)
    for start in range(len(ids)):
        if not waiting[start]:
            continue
        waiting[start], edge = False, near[start] & ~reached
        frontier = [start]
        while frontier:
            row = frontier.pop()
            new_columns = np.flatnonzero(near[row] & ~reached)
            reached[new_columns] = True
            bridges += [(int(ids[row]), 0, int(others[c])) for c in new_columns]
            new_rows = np.flatnonzero(near[:, new_columns].any(axis=1) & waiting) if len(new_columns) else []
            for other in new_rows:
                bridges.append((int(ids[other]), 0, int(others[new_columns[near[other, new_columns].argmax()]])))
            waiting[new_rows] = False
            frontier += list(new_rows)
    return bridges


def _side(row, side: str) -> tuple:
    vectors = _unit(np.stack([np.frombuffer(v, dtype=np.float32) for v in row[f"{side}_vectors"]]))
    return np.array(row[f"{side}_ids"]), vectors, np.array(row[f"{side}_weights"]), [np.frombuffer(x, dtype=np.int64) for x in row[f"{side}_leaves"]]


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more.

    One row per input row: the id, ``n_links`` (vectors linked directly, equal ones
    included), ``component_id`` (smallest id reachable, its own included) and ``kept``
    (it is that smallest one).  Null and zero vectors and those with null or
    non-finite parts link with nothing; others link with vectors of their own length.
    Ids are whole numbers and should be unique.
    """
    spark, vector = rows.sparkSession, F.col(vector_column).cast("array<float>")
    sound = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    keyed = rows.select(F.col(id_column).cast("long").alias("id"), F.when(sound, vector).alias("vector"))
    keyed = keyed.withColumns({name: F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(seed), "vector")) for seed, name in enumerate(["print_a", "print_b"])})
    prints = ["print_a", "print_b"]
    copies = stored(keyed.where("vector is not null").groupBy(*prints).agg(F.min_by("vector", "id").alias("vector"), F.min("id").alias("id"), F.count("*").alias("weight")), "vectors")

    fitted = {}
    for dimension, total in sorted(copies.groupBy(F.size("vector")).agg(F.sum("weight")).collect()):
        sample = np.empty((0, dimension))
        if total > LEAF_VECTORS:
            share = F.pmod(F.col("print_a"), F.lit(1 << 30)) < float(1 << 30) * SAMPLE_VECTORS / total
            found = copies.where((F.size("vector") == dimension) & share).select("vector").limit(2 * SAMPLE_VECTORS).toPandas()["vector"]
            sample = _unit(np.stack(found)) if len(found) else sample
        # Each forest numbers its leaves in a range of its own.
        fitted[dimension] = len(fitted) << 43, Forest.fit(sample, max(0, math.ceil(math.log2(total / LEAF_VECTORS))))
    forests = spark.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimension, part in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(part["vector"]).astype(np.float32)
                first, forest = forests.value[dimension]
                leaves = [first + x for x in forest.leaves(_unit(vectors))]
                yield pd.DataFrame({"id": part["id"], "weight": part["weight"], "vector": [v.tobytes() for v in vectors], "leaves": [x.tobytes() for x in leaves], "leaf": leaves})

    placed = copies.select("id", "weight", "vector").mapInPandas(place, "id long, weight long, vector binary, leaves binary, leaf array<long>")
    placed = stored(placed, "placed").withColumn("leaf", F.explode("leaf"))
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    members = placed.join(blocks, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    members = members.groupBy("leaf", "part", "parts").agg(F.collect_list(F.struct("id", "vector", "weight", "leaves")).alias("rows"))
    members = stored(members.select("leaf", "part", "parts", *(F.col(f"rows.{c}").alias(n) for c, n in (("id", "ids"), ("vector", "vectors"), ("weight", "weights"), ("leaves", "leaves")))), "blocks")
    names = ["ids", "vectors", "weights", "leaves"]
    alone = members.select("leaf", *(F.col(n).alias(f"left_{n}") for n in names), *(F.lit(None).cast(members.schema[n].dataType).alias(f"right_{n}") for n in names))
    split = members.where("parts > 1")
    left = split.select("leaf", F.col("part").alias("one"), *(F.col(n).alias(f"left_{n}") for n in names))
    right = split.select("leaf", F.col("part").alias("two"), *(F.col(n).alias(f"right_{n}") for n in names))
    pairs = alone.unionByName(left.join(right, "leaf").where("one < two").drop("one", "two"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                found = compare_block(row["leaf"], _side(row, "left"), None if row["right_ids"] is None else _side(row, "right"), least)
                yield pd.DataFrame(found, columns=["id", "links", "other"], dtype="int64")

    links = stored(pairs.mapInPandas(compare, "id long, links long, other long"), "near")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    found = stored(copies.select("id", "weight", *prints).join(counts, "id", "left").join(groups, "id", "left").withColumnRenamed("id", "first_id"), "found")
    component = F.coalesce("component", "first_id", "id")
    return keyed.drop("vector").join(found, prints, "left").select(
        F.col("id").alias(id_column), (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
