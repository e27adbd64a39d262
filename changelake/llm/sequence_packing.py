"""Packing tokenized documents into as few fixed-length sequences as possible.

Only lengths decide how full a sequence gets, and there are no more lengths than
tokens in a sequence.  The plan is therefore made on the table of lengths, whatever
the number of documents, and says how many sequences hold which lengths.  Martello
and Toth's dominance test comes first, from the longest piece down: where a piece and its partners
cannot be beaten by any other choice, that sequence is settled.  Best fit places the
rest.  Spark numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.tables import listed, stored
from changelake.llm.word_tokens import EndMarkedBpe, WordMemory
from changelake.llm.words import text_slices, words_of

END_TOKEN = 1
#: Rows and tokens numbered together; more pieces of one length are numbered in parts.
PART_ROWS, PART_TOKENS = 20_000, 4_000_000


@lru_cache(maxsize=4)
def _vocabulary(tokenizer_file: str) -> EndMarkedBpe:
    """A tokenizer file's vocabulary, read once per worker."""
    return EndMarkedBpe(tokenizer_file)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    memory, end = WordMemory(_vocabulary(tokenizer_file)), END_TOKEN.to_bytes(4, "little")
    for batch in batches:
        for first, last in text_slices(batch["text"]):
            ids, bounds = memory.tokens(words_of(batch["text"].slice(first, last - first)))
            rows = []
            for doc, a, b in zip(batch["id"].slice(first, last - first).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own, length = ids[a:b].tobytes() + end, b - a + 1
                rows += [(doc, k, start, min(capacity, length - start), own[4 * start : 4 * (start + capacity)]) for k, start in enumerate(range(0, length, capacity))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], ["id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with the end token and cut those over ``capacity``.

    One row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  A null or
    empty text is the end token alone.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = texts.mapInArrow(lambda batches: _pieces(batches, tokenizer_file, capacity), "id long, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_column)


class _Lengths:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int]):
        self.left = {size: n for size, n in counts.items() if n > 0}
        self.sizes = sorted(self.left)

    def take(self, size: int, count: int) -> None:
        self.left[size] -= count
        if not self.left[size]:
            del self.left[size]
            self.sizes.pop(bisect.bisect_left(self.sizes, size))

    def largest(self, limit: int) -> int | None:
        at = bisect.bisect_right(self.sizes, limit)
        return self.sizes[at - 1] if at else None

    def smallest(self, count: int) -> int | None:
        """Joint length of the ``count`` shortest pieces."""
        total = 0
        for size in self.sizes:
            used = min(count, self.left[size])
            total, count = total + used * size, count - used
            if not count:
                return total
        return None


def _dominating(lengths: _Lengths, capacity: int, size: int) -> tuple[int, ...] | None:
    """A set with a piece of length ``size`` that no other feasible set with it can beat, if the test finds one."""
    lengths.take(size, 1)
    room, found = capacity - size, None
    partner = lengths.largest(room)
    if partner is None:
        found = (size,)
    elif partner == room or (pair := lengths.smallest(2)) is None or pair > room:
        found = (size, partner)
    elif (triple := lengths.smallest(3)) is None or triple > room:
        third, middle = lengths.largest(room - partner), lengths.largest(room // 2) or 0
        fitting = lengths.sizes[: bisect.bisect_right(lengths.sizes, room)]
        if partner >= max((a + (lengths.largest(room - a) or 0) for a in fitting if a < room)):
            found = (size, partner)
        elif third and middle <= third and (third != partner or lengths.left[partner] > 1):
            found = (size, partner, third)
    lengths.left[size] = lengths.left.get(size, 0) + 1
    if lengths.left[size] == 1:
        bisect.insort(lengths.sizes, size)
    return found


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns runs ``(length, pieces, per_sequence, first_sequence, offset)``: the next
    ``pieces`` pieces of that length fill ``per_sequence`` places in each sequence
    from ``first_sequence`` on, starting at ``offset``.
    """
    lengths, runs, sequences = _Lengths(counts), [], 0
    #: Open sequences by room left: runs of neighbouring sequences.
    open_by_room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def keep_open(room: int, first: int, count: int) -> None:
        if room not in open_by_room:
            bisect.insort(rooms, room)
            open_by_room[room] = []
        open_by_room[room].append((first, count))

    longest = lengths.largest(capacity)
    while longest is not None:
        together = _dominating(lengths, capacity, longest)
        if together is None:
            # Left to best fit, or to a shorter piece that it goes with.
            longest = lengths.largest(longest - 1)
            continue
        need = {size: together.count(size) for size in together}
        times = min(lengths.left[size] // n for size, n in need.items())
        offset = 0
        for size, n in need.items():
            runs.append((size, n * times, n, sequences, offset))
            offset += n * size
            lengths.take(size, n * times)
        sequences += times
        longest = lengths.largest(longest)

    for size in reversed(lengths.sizes):
        left = lengths.left[size]
        while left:
            at = bisect.bisect_left(rooms, size)
            room = rooms[at] if at < len(rooms) else capacity
            first, count = open_by_room[room].pop() if at < len(rooms) else (sequences, -(-left // (capacity // size)))
            if at == len(rooms):
                sequences += count
            elif not open_by_room[room]:
                del open_by_room[room], rooms[at]
            each = min(room // size, left)
            used = min(count, left // each)
            runs.append((size, each * used, each, first, capacity - room))
            left -= each * used
            keep_open(room - each * size, first, used)
            if used < count:
                keep_open(room, first + used, count - used)
    return runs


def pack_pieces(pieces: DataFrame, keys: list[str], capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``keys`` identify a piece.  Places in a sequence are gapless from 0.  Pieces of
    equal length are interchangeable, so a third of all rows may share one.
    """
    parts = F.greatest(F.ceil(F.col("__rows") / PART_ROWS), F.ceil(F.col("__rows") * F.col("length") / PART_TOKENS), F.lit(1))
    part = F.pmod(F.xxhash64(*keys), parts)
    totals = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(size < 1 or size > capacity for size in totals):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    planned, first = [], dict.fromkeys(totals, 0)
    for size, count, each, sequence, offset in plan_sequences(totals, capacity):
        planned.append((size, first[size], first[size] + count, each, sequence, offset))
        first[size] += count
    spark = pieces.sparkSession
    runs = stored(listed(spark, planned, "__length long, __from long, __to long, __each long, __sequence long, __offset long"), "runs")
    sizes = stored(listed(spark, totals.items(), "length long, __rows long"), "lengths")

    parted = pieces.drop("sequence_id", "offset").join(sizes, "length").withColumn("__part", part).drop("__rows")
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("length", "__part").count().select("length", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("length", "__part").orderBy(*keys)
    ranked = parted.withColumn("__rank", F.row_number().over(within) - 1).join(starts, ["length", "__part"]).withColumn("__rank", F.col("__rank") + F.col("__start"))
    placed = ranked.join(runs, (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("__from"), F.col("__to") - 1))
    step = F.col("__rank") - F.col("__from")
    return placed.select(
        *(F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")),
        (F.col("__sequence") + F.floor(step / F.col("__each"))).cast("bigint").alias("sequence_id"),
        (F.col("__offset") + step % F.col("__each") * F.col("length")).cast("bigint").alias("offset"),
    )
