"""Ranked full-text search by inner products of impact vectors, longest vectors first.

A document is a vector of term impacts, an item a vector of term counts, and the score is
their inner product.  No score exceeds the product of the two lengths (Cauchy-Schwarz).  So
vectors are sorted by length and cut into buckets: once an item has enough good documents,
buckets that are too short for it are skipped whole.  Inside a bucket, an item's few largest
coordinates are multiplied out and the rest is bounded by the lengths that are left.  Only
documents whose bound reaches the item's worst kept score are scored in full, in integers.

Items are searched in blocks whose terms fit in memory; each block goes over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.tables import stored
from changelake.llm.words import text_slices, words_of

#: Bytes that no term holds: ASCII other than letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Terms of the items searched together (an item with more is searched alone).
BLOCK_TERMS = 16_384
#: Numbers in a bucket's matrix of impacts, and vectors in a bucket at most.
BUCKET_NUMBERS, BUCKET_VECTORS = 4_194_304, 1024
#: Coordinates of an item that are multiplied out before the rest is bounded.
FOCUS = 8
#: Room for rounding in the bounds, which are floating-point numbers; scores are not.
_SLACK = 1 + 1e-9


@dataclass(frozen=True)
class _Items:
    """A block of items: their ids, the hashes of their terms in order, and each item's terms and counts."""

    ids: list[int]
    terms: np.ndarray
    places: list[np.ndarray]
    counts: list[np.ndarray]


def _blocks(items: DataFrame) -> Iterator[_Items]:
    """The items in blocks, read one after the other."""

    def block(held: list[tuple[int, np.ndarray, np.ndarray]], terms: np.ndarray) -> _Items:
        return _Items([i for i, _, _ in held], terms, [np.searchsorted(terms, own) for _, own, _ in held], [n for _, _, n in held])

    held, terms = [], np.empty(0, dtype=np.uint64)
    for row in items.toLocalIterator():
        own, counts = np.unique(words_of(pa.array([row["text"]], pa.string()), _BETWEEN, lower=True).hashes, return_counts=True)
        both = np.union1d(terms, own)
        if held and len(both) > BLOCK_TERMS:
            yield block(held, terms)
            held, both = [], own
        held.append((row["id"], own, counts))
        terms = both
    if held:
        yield block(held, terms)


def _vectors(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which of ``terms`` it has how often."""
    for batch in batches:
        for first, stop in text_slices(batch["text"]):
            part = batch.slice(first, stop - first)
            words = words_of(part["text"], _BETWEEN, lower=True)
            place = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
            wanted = np.flatnonzero(terms[place] == words.hashes) if len(terms) else np.empty(0, dtype=int)
            text = np.searchsorted(words.bounds, wanted, side="right") - 1
            keys, counts = np.unique(text * len(terms) + place[wanted], return_counts=True)
            bounds = np.searchsorted(keys, np.arange(len(part) + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, pa.array(values.astype(np.int32))) for values in (keys % max(len(terms), 1), counts)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(words.bounds)), *lists], ["id", "n", "terms", "counts"])


def term_weights(documents: int, frequencies: np.ndarray) -> np.ndarray:
    """Weight of terms that so many of the ``documents`` hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequencies.tolist()], dtype=np.int64)


def _weighted(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, total: int) -> Iterator[pa.RecordBatch]:
    """Impact vectors and their lengths, from counts."""
    for batch in batches:
        offsets = batch["terms"].offsets.to_numpy()
        terms, counts = batch["terms"].flatten(), batch["counts"].flatten().to_numpy().astype(np.int64)
        norms = 75 + 25 * batch["n"].to_numpy() * documents // max(total, 1)
        values = weights[terms.to_numpy()] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norms, np.diff(offsets))))
        bounds = offsets - offsets[0]
        squares = np.add.reduceat(np.append(values.astype(np.float64) ** 2, 0), bounds[:-1])
        lengths = np.sqrt(np.where(np.diff(bounds) > 0, squares, 0))
        listed = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), column) for column in (terms, pa.array(values))]
        yield pa.RecordBatch.from_arrays([batch["id"], *listed, pa.array(lengths)], ["id", "terms", "impacts", "length"])


class _Best:
    """The best documents found for each item so far."""

    def __init__(self, items: _Items, top: int):
        self.top, self.rows = top, [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items.ids]
        self.least = np.ones(len(items.ids))

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = (np.concatenate(pair) for pair in zip(self.rows[item], (scores, docs)))
        order = np.lexsort((docs, -scores))[: self.top]
        self.rows[item] = scores[order], docs[order]
        if len(order) == self.top:
            self.least[item] = scores[order[-1]]


def _search_bucket(matrix: np.ndarray, lengths: np.ndarray, docs: np.ndarray, items: _Items, best: _Best) -> None:
    """Score a bucket's documents (rows of impacts) for every item that they may still matter to."""
    for k, (places, counts) in enumerate(zip(items.places, items.counts)):
        if not len(places) or lengths[0] * math.sqrt(float(counts @ counts)) * _SLACK < best.least[k]:
            continue
        own = matrix[:, places]
        # The largest coordinates first; what is left of both vectors bounds the rest.
        order = np.argsort(-own.max(axis=0) * counts)
        focus, rest = order[:FOCUS], counts[order[FOCUS:]]
        near = own[:, focus].astype(np.float64)
        left = np.sqrt(np.maximum(lengths**2 * _SLACK - (near**2).sum(axis=1), 0))
        bound = near @ counts[focus] + left * math.sqrt(float(rest @ rest))
        found = np.flatnonzero(bound * _SLACK >= best.least[k])
        scores = own[found] @ counts
        good = scores >= best.least[k]
        if good.any():
            best.add(k, scores[good], docs[found[good]])


def _search(batches: Iterator[pa.RecordBatch], items: _Items, top: int) -> Iterator[pa.RecordBatch]:
    """A task's best documents for every item; its vectors come longest first."""
    best = _Best(items, top)
    rows_at_once = max(1, min(BUCKET_VECTORS, BUCKET_NUMBERS // max(len(items.terms), 1)))
    for batch in batches:
        for first in range(0, len(batch), rows_at_once):
            part = batch.slice(first, rows_at_once)
            matrix = np.zeros((len(part), len(items.terms)), dtype=np.int64)
            row = np.repeat(np.arange(len(part)), np.diff(part["terms"].offsets.to_numpy()))
            matrix[row, part["terms"].flatten().to_numpy()] = part["impacts"].flatten().to_numpy()
            _search_bucket(matrix, part["length"].to_numpy(), part["id"].to_numpy(), items, best)
    for number, (item, (scores, docs)) in enumerate(zip(items.ids, best.rows)):
        columns = [pa.array([number] * len(docs), pa.int64()), pa.array([item] * len(docs), pa.int64()), pa.array(docs), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "item_id", "id", "score"])


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for each item's text: ``item_column``, ``rank`` from 1, ``id_column``, ``score``.

    Terms are runs of ASCII letters, digits and any other characters beyond ASCII; only A-Z
    are lower-cased.  A term counts as often as the item has it, weighs more the fewer
    documents hold it, and gains little from many occurrences in one document, less in a
    long one.  All statistics come from all documents, and scores are whole numbers.

    Documents that share no term with an item are not listed for it.  Equal scores go by
    ascending id, rows without an id last.  Items without terms, null texts among them, find
    nothing; items that repeat are searched one by one.  Other columns are ignored.
    """
    no_id = F.lit(int(np.iinfo(np.int64).max))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), no_id).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = None
    for block in _blocks(items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"))):
        counted = texts.mapInArrow(lambda batches, terms=block.terms: _vectors(batches, terms), "id long, n long, terms array<int>, counts array<int>")
        vectors = stored(counted, "term-counts")
        size = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
        frequencies = np.zeros(len(block.terms), dtype=np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequencies[row["term"]] = row["count"]
        weights = term_weights(size.documents, frequencies)
        weigh = lambda batches, weights=weights, size=size: _weighted(batches, weights, size.documents, size.total)
        weighted = vectors.where(F.size("terms") > 0).mapInArrow(weigh, "id long, terms array<int>, impacts array<long>, length double")
        search = lambda batches, block=block: _search(batches, block, top)
        best = weighted.sortWithinPartitions(F.desc("length")).mapInArrow(search, "number long, item_id long, id long, score long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", F.nullif("id", no_id).alias("id"), "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, rank int, id long, score long")
    return found.select(F.col("item_id").alias(item_column), "rank", F.col("id").alias(id_column), "score")
