"""Near-duplicate texts by an inverted join over signature coordinates.

Every distinct shingle set gets a signature of ``COORDINATES`` minimum hashes.
Two sets of similarity s agree on about that share of the coordinates, so a pair
to be linked agrees on at least ``match_threshold`` of them.  The join posts sets
under their (coordinate, value) pairs and merges the posting lists:

* values that only one set has cannot match and are skipped, and a set with fewer
  shared values than the match threshold is skipped whole;
* only a set's rarest shared values are merged (its prefix): two sets that agree
  on enough coordinates must meet in both prefixes.

Sets that meet form clusters.  Inside a cluster the full shingle sets are
compared: first all with one hub, then the rest in blocks, so that thousands of
near copies cost one comparison each instead of one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from changelake.llm.components import connected_components
from changelake.llm.tables import likely_among, stored, written
from changelake.llm.words import TextWords, mix, shingles, text_slices, windows, words_of
from changelake.workspace import new_work_dir, passing_tables

COORDINATES = 64
#: Shingles whose sets are compared in one block (8 bytes each).
BLOCK_SHINGLES = 512_000
#: Sets in one block at most, on average.
BLOCK_SETS = 1024
_SALTS = np.random.default_rng(7).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLICE = 8_192


def match_threshold(percent: int) -> int:
    """Coordinates on which a pair at the similarity limit agrees, less five standard deviations."""
    share = percent / 100
    return max(1, math.floor(COORDINATES * share - 5 * math.sqrt(COORDINATES * share * (1 - share))))


def signatures(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One value per coordinate for each set ``members[bounds[i]:bounds[i + 1]]``: its smallest hash under that coordinate's salt."""
    places = np.arange(COORDINATES, dtype=np.uint64)
    return np.stack([mix(np.minimum.reduceat(members * salt, bounds[:-1]) + place) for salt, place in zip(_SALTS, places)], axis=1)


def text_shingles(words: TextWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of several texts in a row, and where each text's begin (and the last end)."""
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(text[width - 1 :] == text[: max(0, len(text) - width + 1)])
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = [windows(words.hashes[a:b], b - a) for a, b in zip(words.bounds[short], words.bounds[short + 1])]
    found, owner = np.concatenate([windows(words.hashes, width)[inside], *whole]), np.concatenate([text[inside], short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[first], np.searchsorted(owner[first], np.arange(len(counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            members, bounds = text_shingles(words_of(batch["text"].slice(start, stop - start), lower=True), width)
            sizes = np.diff(bounds)
            held = np.flatnonzero(sizes)
            prints = np.zeros((2, len(sizes)), dtype=np.uint64)
            signed = np.empty(0, dtype=np.uint64)
            if len(held):
                edges = np.append(bounds[held], len(members))
                prints[:, held] = np.add.reduceat(members, edges[:-1]), np.bitwise_xor.reduceat(mix(members), edges[:-1])
                signed = signatures(members, edges).ravel()
            ends = COORDINATES * np.concatenate([[0], np.cumsum(sizes > 0)])
            coordinates = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed.view(np.int64)))
            columns = [pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), coordinates]
            yield pa.RecordBatch.from_arrays([batch["id"].slice(start, stop - start), *columns], ["id", "n_shingles", "print_a", "print_b", "coordinates"])


def _posting_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_id, cluster, weight)`` of the sets whose prefixes meet another set's."""
    need = match_threshold(percent)
    postings = sets.select("set_id", F.explode("coordinates").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("size"), F.min("set_id").alias("leader")).where("size > 1")
    lists = stored(lists, "lists")
    shared = likely_among(postings, "value", lists.select("value")).join(lists, "value").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("size", "value", "leader"))).alias("lists"), F.sum("size").alias("weight")
    )
    prefix = F.expr(f"slice(lists, 1, size(lists) - {need - 1})")
    met = stored(
        shared.where(F.size("lists") >= need).select("set_id", "weight", F.array_distinct(F.transform(prefix, lambda x: x["leader"])).alias("leaders")),
        "meetings",
    )
    clusters = connected_components(met.select("set_id", F.explode("leaders").alias("leader")), "set_id", "leader")
    return clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")).join(met.select("set_id", "weight"), "set_id", "left")


def _numbers(value: bytes) -> np.ndarray:
    return np.frombuffer(value, dtype=np.uint64)


def _alike(common, size_a, size_b, percent: int):
    return 100 * common >= percent * (size_a + size_b - common)


def _hub_test(width: int, percent: int):
    @F.pandas_udf("members binary, linked boolean")
    def tested(text: pd.Series, hub: pd.Series) -> pd.DataFrame:
        rows = []
        for own, center in zip((shingles(t, width) for t in text), map(_numbers, hub)):
            common = np.intersect1d(own, center, assume_unique=True).size
            rows.append((own.tobytes(), bool(_alike(common, len(own), len(center), percent))))
        return pd.DataFrame(rows, columns=["members", "linked"])

    return tested


def common_counts(members: list[np.ndarray], sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set on one side with every set on the other."""
    shared = np.intersect1d(*(np.concatenate(side) for side in (members, sets)))
    total = np.zeros((len(members), len(sets)), dtype=np.float32)
    for start in range(0, len(shared), _SLICE):
        part, held = shared[start : start + _SLICE], []
        for side in (members, sets):
            rows = np.repeat(np.arange(len(side)), [len(s) for s in side])
            values = np.concatenate(side)
            places = np.minimum(np.searchsorted(part, values), len(part) - 1)
            inside = part[places] == values
            held.append(np.zeros((len(side), len(part)), dtype=np.float32))
            held[-1][rows[inside], places[inside]] = 1
        total += held[0] @ held[1].T
    return total.astype(np.int64)


def links_between(ids: list[int], members: list[np.ndarray], others: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from ``ids`` to ``others`` that span the same components as all links between them."""
    root = {i: i for i in [*ids, *others]}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    sizes, other_sizes = (np.array([len(s) for s in side]) for side in (members, sets))
    alike = _alike(common_counts(members, sets), sizes[:, None], other_sizes[None, :], percent)
    found = []
    for one, near in zip(ids, alike):
        for k in np.flatnonzero(near):
            a, b = find(one), find(others[k])
            if a != b:
                root[a] = b
                found.append((one, others[k]))
    return found


def _block_links(percent: int):
    link = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            sides = [zip(batch[f"{side}_ids"], batch[f"{side}_sets"].map(lambda sets: [_numbers(x) for x in sets])) for side in ("loose", "block")]
            for loose, block in zip(*sides):
                found += links_between(*loose, *block, percent)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare, link


def _blocks(sizes: Column) -> Column:
    """Blocks needed for all sets of a group."""
    return F.ceil(F.sum(sizes / BLOCK_SHINGLES + 1 / BLOCK_SETS))


def _one_text_each(texts: DataFrame) -> DataFrame:
    """One row per id: rows that repeat an id with an equal text would be compared with each other."""
    repeated = stored(texts.groupBy("id").count().where("count > 1").select("id"), "repeated")
    if repeated.isEmpty():
        return texts
    return texts.join(repeated, "id", "left_anti").unionByName(texts.join(repeated, "id", "left_semi").dropDuplicates(["id"]))


def _confirmed_links(clusters: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets of one cluster whose full sets are similar enough.

    Texts travel instead of their sets where they can, as they compress and sets do not.
    """

    @F.pandas_udf(BinaryType())
    def full_set(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t, width).tobytes())

    heaviest = F.max_by("set_id", F.struct(F.coalesce("weight", F.lit(0)), -F.col("set_id")))
    texts = _one_text_each(texts)
    hubs = stored(clusters.groupBy("cluster").agg(heaviest.alias("hub"), _blocks(F.col("n_shingles")).alias("blocks")), "hubs")
    centers = likely_among(texts, "id", hubs.select("hub")).join(hubs.withColumnRenamed("hub", "id"), "id").select(
        "cluster", "blocks", F.col("id").alias("hub"), full_set("text").alias("center")
    )
    members = likely_among(texts, "id", clusters.select("set_id")).join(clusters.withColumnRenamed("set_id", "id"), "id").withColumnRenamed("id", "set_id")
    test = _hub_test(width, percent)("text", "center").alias("test")
    tested = members.join(centers, "cluster").select("set_id", "cluster", "hub", "n_shingles", F.pmod(F.xxhash64("set_id"), "blocks").alias("block"), test)
    tested = stored(tested.select("set_id", "cluster", "hub", "n_shingles", "block", "test.*"), "tested")

    def blocks(rows: DataFrame, side: str) -> DataFrame:
        grouped = rows.groupBy("cluster", side).agg(F.collect_list(F.struct("set_id", "members")).alias("rows"))
        return grouped.select("cluster", side, F.col("rows.set_id").alias(f"{side}_ids"), F.col("rows.members").alias(f"{side}_sets"))

    unlinked = tested.where("not linked")
    loose_blocks = stored(unlinked.groupBy("cluster").agg(_blocks(F.col("n_shingles")).alias("loose_blocks")), "loose")
    loose = blocks(unlinked.join(loose_blocks, "cluster").withColumn("loose", F.pmod(F.xxhash64("set_id"), "loose_blocks")), "loose")
    # Pairs of blocks are made from their numbers, so that the blocks of a large cluster meet in many tasks.
    pairs = loose.join(hubs.select("cluster", "blocks"), "cluster").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    met = pairs.join(blocks(tested.join(loose_blocks, "cluster", "left_semi"), "block"), ["cluster", "block"])
    compare, link = _block_links(percent)
    rest = met.select("loose_ids", "loose_sets", "block_ids", "block_sets").mapInPandas(compare, link)
    return tested.where("linked and set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).unionByName(rest)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose ``width``-word shingle sets have a Jaccard similarity of ``percent``/100 or more.

    Returns one row per input row: ``id_column``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (it is that smallest one).  Null, empty and wordless texts have no
    shingles and link with nothing.  A text shorter than the window counts as one
    shingle.  Ids are whole numbers and should be unique; rows that repeat an id
    with an equal text get equal results.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_shingles long, print_a long, print_b long, coordinates array<long>"
    prints = ["n_shingles", "print_a", "print_b"]
    spark = docs.sparkSession
    # Each block's work tables go once its result is written: signatures are not kept while full sets are compared.
    sizes_path, owners_path = new_work_dir(spark, "sizes"), new_work_dir(spark, "owners")
    with passing_tables(spark):
        copies_path, clusters_path = new_work_dir(spark, "copies"), new_work_dir(spark, "clusters")
        with passing_tables(spark):
            signed = stored(texts.mapInArrow(lambda batches: _signatures(batches, width), schema), "signatures")
            sizes = written(signed.drop("coordinates"), sizes_path)
            copies = written(sizes.where("n_shingles > 0").groupBy(*prints).agg(F.min("id").alias("set_id")), copies_path)
            sets = signed.join(copies.select(F.col("set_id").alias("id")), "id", "left_semi").select(F.col("id").alias("set_id"), "coordinates")
            clusters = written(_posting_clusters(sets, percent).join(copies.select("set_id", "n_shingles"), "set_id"), clusters_path)
        groups = connected_components(_confirmed_links(clusters, texts, width, percent), "a", "b")
        owned = copies.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        owners = written(owned.select(*prints, F.coalesce("component", "set_id").alias("component_id")), owners_path)
    component = F.coalesce("component_id", "id")
    return sizes.join(owners, prints, "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
