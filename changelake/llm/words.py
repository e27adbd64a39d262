"""Words and word shingles of a text as 64-bit numbers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Everything works on the UTF-8 bytes of one whole
text with NumPy, so cost is linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, size=256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _base_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling-hash base and of its inverse, kept for later texts."""
    if len(_powers["up"]) < length:
        size = max(1 << 16, 1 << int(length).bit_length())
        for name, factor in (("up", _BASE), ("down", _UNBASE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_spans(data: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words in ``data``; ``between`` marks the bytes that no word holds."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~between[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of ``data``."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word of the text, in order; A-Z count as a-z if ``lower``."""
    raw = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(raw.lower() if lower else raw, dtype=np.uint8)
    return span_hashes(data, *word_spans(data))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words (none if there are fewer)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + count]
    return mix(total)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a text, sorted.

    A text with fewer words gives its whole word sequence as one shingle; a null
    or wordless text gives none.
    """
    hashes = word_hashes(text)
    return np.unique(windows(hashes, min(width, len(hashes)))) if len(hashes) else hashes


@dataclass(frozen=True)
class TextWords:
    """The words of several texts in one go.

    ``data`` holds the texts' bytes, each text followed by a line feed; word i spans
    ``data[starts[i]:ends[i]]``, and the words of text k are ``bounds[k]`` to ``bounds[k + 1]``.
    Text k begins at ``data[places[k]]``.
    """

    data: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(texts: pa.Array, between: np.ndarray = _IS_SPACE, lower: bool = False) -> TextWords:
    """Split and hash the words of a string array; nulls have none, and A-Z count as a-z if ``lower``."""
    end, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    lines = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), end), end, line_feed)
    places = np.frombuffer(lines.buffers()[1], dtype=np.int64)[lines.offset : lines.offset + len(lines) + 1]
    raw = lines.buffers()[2].to_pybytes() if len(lines) else b""
    data = np.frombuffer(raw.lower() if lower else raw, dtype=np.uint8)
    starts, ends = word_spans(data, between)
    hashes = span_hashes(data, starts, ends)
    return TextWords(data, places, starts, ends, hashes, np.searchsorted(starts, places))


def text_slices(texts: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts that hold about ``size`` bytes together (one text at least)."""
    held = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = held[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(held, before + size, side="right")))
        yield start, stop
        start = stop
