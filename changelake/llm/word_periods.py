"""Stretches of a text that repeat a few words over and over.

Such a run of period q has words q apart that are identical.  It is found by block
convolution.  At each dyadic scale the words are cut into blocks, and the sum of squared
differences between a block and every place in the words after it is computed exactly, by
number-theoretic transforms modulo a prime.  Where it is zero the block occurs again, and
the distance is a period that word-by-word comparison then extends both ways.

A block of b words is responsible for periods from (2b - 1)/3 up to (4b - 2)/3: a run of four
periods or more always holds a whole block and its next occurrence.  Blocks that cannot
occur again near enough, because one of their words does not, need no transform.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.words import TextWords, text_slices, words_of

#: 15 * 2^27 + 1: prime, with roots of unity for transforms of up to 2^27 words.
PRIME = np.uint64(15 * 2**27 + 1)
_GENERATOR = 31
#: Numbers in one transform; larger sets of blocks are transformed in parts.
_TRANSFORMED = 1 << 19
LEAST_LENGTH, LEAST_PERIODS = 6, 4
_NEVER = np.iinfo(np.int64).max


@lru_cache(maxsize=64)
def _roots(order: int, inverse: bool) -> np.ndarray:
    """The first ``order``/2 powers of a root of unity of that order."""
    prime = int(PRIME)
    root = pow(_GENERATOR, (prime - 1) // order, prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(max(1, order // 2), dtype=np.uint64)
    known = 1
    while known < len(powers):
        powers[known : 2 * known] = powers[:known] * np.uint64(pow(root, known, prime)) % PRIME
        known *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME * _roots(2 * half, False) % PRIME], axis=2).reshape(rows.shape)
        half //= 2
    return rows


def _back(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``_transform`` is given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2).reshape(rows.shape)
        half *= 2
    return rows * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def recurrences(values: np.ndarray, starts: np.ndarray, block: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, distance)`` of every place up to ``reach`` after a block where all its values occur again.

    ``values`` are below ``PRIME`` and go on for 4 blocks after each start.
    """
    size = 4 * block
    found = []
    for first in range(0, len(starts), max(1, _TRANSFORMED // size)):
        own = starts[first : first + max(1, _TRANSFORMED // size)]
        window = values[own[:, None] + np.arange(size)]
        window[:, block + reach :] = 0
        reversed_block = np.zeros_like(window)
        reversed_block[:, -np.arange(block)] = window[:, :block]
        products = _back(_transform(window) * _transform(reversed_block) % PRIME)[:, 1 : reach + 1]
        squares = np.zeros((len(own), size + 1), dtype=np.uint64)
        np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
        there = squares[:, block + 1 : block + reach + 1] - squares[:, 1 : reach + 1]
        differences = (squares[:, block : block + 1] + there + np.uint64(2) * (PRIME - products)) % PRIME
        rows, distances = np.nonzero(differences == 0)
        found.append((own[rows], distances + 1))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values two arrays share."""
    start, step = 0, 64
    while start < len(one):
        differ = np.flatnonzero(one[start : start + step] != other[start : start + step])
        if len(differ):
            return start + int(differ[0])
        start, step = start + step, 2 * step
    return len(one)


def _next_distances(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How far after each word it occurs again in its text."""
    order = np.argsort(hashes, kind="stable")
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    distances = np.full(len(hashes), _NEVER)
    distances[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return distances


def word_runs(hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every maximal run in texts whose words have these hashes.

    Text k holds the words from ``bounds[k]`` up to ``bounds[k + 1]``.  A run has at least
    ``LEAST_PERIODS`` periods and ``LEAST_LENGTH`` words.
    """
    lengths = np.diff(bounds)
    longest = int(lengths.max(initial=0)) // LEAST_PERIODS
    if not longest:
        return []
    text = np.repeat(np.arange(len(lengths)), lengths)
    opens, closes = bounds[text], bounds[text + 1]
    farthest, block = _next_distances(hashes, text), 1
    values = np.zeros(0, dtype=np.uint64)
    # The known run around each word that reaches farthest.
    known_end, known_period = np.zeros(len(hashes), dtype=np.int64), np.ones(len(hashes), dtype=np.int64)
    runs: dict[tuple[int, int], int] = {}
    while (4 * block - 1) / 3 <= longest:
        farthest = np.maximum(farthest[0::2][: len(farthest) // 2], farthest[1::2])
        block *= 2
        reach = (4 * block - 2) // 3
        starts = np.flatnonzero(farthest <= reach) * block
        starts = starts[closes[starts] > starts + block]
        # Within a known run nothing but multiples of its period can be found.
        starts = starts[known_end[starts] < np.minimum(starts + block + reach, closes[starts])]
        if not len(starts):
            continue
        if len(values) < len(hashes) + 4 * block:
            values = np.concatenate([hashes % PRIME, np.zeros(8 * block, dtype=np.uint64)])
        at, distances = recurrences(values, starts, block, reach)
        new = (at + distances + block <= closes[at]) & ((known_end[at] < at + distances + block) | (distances % known_period[at] != 0))
        at, distances = at[new], distances[new]
        fresh, last = [], (0, 0, 0)
        for k in np.lexsort((at, distances)):
            p, d = int(at[k]), int(distances[k])
            if d == last[2] and last[0] <= p and p + d + block <= last[1]:
                continue
            low, high = int(opens[p]), int(closes[p])
            right = _agreeing(hashes[p : high - d], hashes[p + d : high])
            if right < block:
                continue
            start = p - _agreeing(hashes[low:p][::-1], hashes[low + d : p + d][::-1])
            last = (start, p + right + d, d)
            if last[1] - start >= max(LEAST_LENGTH, LEAST_PERIODS * d) and last[:2] not in runs:
                runs[last[:2]] = d
                fresh.append(last)
        for start, end, period in fresh:
            farther = known_end[start:end] < end
            known_end[start:end][farther] = end
            known_period[start:end][farther] = period
    return sorted((start, end, period) for (start, end), period in runs.items())


def collapsed_texts(words: TextWords, runs: list[tuple[int, int, int]]) -> pa.Array:
    """Each text's words joined by single spaces, with every run cut down to its first period."""
    cut = np.zeros(len(words.starts) + 1, dtype=np.int64)
    for start, end, period in runs:
        cut[start + period] += 1
        cut[end] -= 1
    kept = np.flatnonzero(np.cumsum(cut[:-1]) == 0)
    bounds = np.searchsorted(kept, words.bounds)
    starts, ends = words.starts[kept], words.ends[kept]
    data = words.data.copy()
    data[ends] = ord(" ")
    # The byte after a word becomes the space before the next one; a text's last word has none.
    stops = ends + 1
    stops[bounds[1:][bounds[1:] > bounds[:-1]] - 1] -= 1
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    np.add.at(edges, stops, -1)
    sizes = np.concatenate([[0], np.cumsum(stops - starts)])
    joined = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(sizes[bounds].astype(np.int64)), pa.py_buffer(joined))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop in text_slices(batch["text"]):
            part = batch.slice(first, stop - first)
            words = words_of(part["text"])
            runs = word_runs(words.hashes, words.bounds)
            own = np.array(runs, dtype=np.int64).reshape(-1, 3)
            offsets = np.searchsorted(own[:, 0], words.bounds).astype(np.int32)
            begin = words.bounds[np.searchsorted(words.bounds, own[:, 0], side="right") - 1]
            fields = [own[:, 0] - begin, own[:, 1] - own[:, 0], own[:, 2]]
            listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"]))
            rows = {"id": part["id"], "n_words": pa.array(np.diff(words.bounds)), "runs": listed, "collapsed": collapsed_texts(words, runs).cast(pa.string())}
            yield pa.RecordBatch.from_pydict(rows)


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of repeated words in whole texts.

    A run is a stretch of words with smallest period q, at least ``4 q`` and 6 words long,
    that no neighbouring word extends.  Words lie between white space (space, tab, line
    feed, vertical tab, form feed, carriage return) and compare exactly.

    One row per input row: ``id_column``, ``n_words``, ``runs`` (array of word number
    ``start``, ``length`` and ``period``, by start and period) and ``collapsed``, the words
    joined by single spaces without those that only repeat: of each run its first period
    stays.  Null, empty and blank texts have no words and no runs.  Rows that repeat get
    equal results, other columns are ignored, and an empty table gives no rows.
    """
    schema = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_found, schema).withColumnRenamed("id", id_column)
