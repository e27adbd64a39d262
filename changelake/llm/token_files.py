"""Tokenized documents in binary files that readers can enter anywhere.

A file is a row of independent zstandard frames, one per document, with the token ids as
little-endian unsigned 32-bit integers.  Then follow

* a frame with the documents' ids, as little-endian signed 64-bit integers;
* a skippable frame with the seek table: per frame its compressed size, its size, and the
  low half of the XXH64 checksum of its content, then the number of frames and a magic
  number.  This is the public seekable form of zstandard, so its tools read the files too.

A reader takes the table from a file's end, the ids from the frame before it, and then
decompresses the frames of the wanted documents only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.tables import stored
from changelake.llm.word_tokens import SpacedBpe
from changelake.llm.words import text_slices

SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a missing document id.
NO_ID = int(np.iinfo(np.int64).min)


@lru_cache(maxsize=4)
def _vocabulary(tokenizer_file: str) -> SpacedBpe:
    """A tokenizer file's vocabulary, read once per worker."""
    return SpacedBpe(tokenizer_file)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to one file; the file is whole once ``close`` returns."""

    def __init__(self, path: str):
        system, place = _opened(path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self._file = system.open_output_stream(place, compression=None)
        self._packer = zstandard.ZstdCompressor(level=1, write_checksum=False)
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int] = []
        self.tokens = 0

    def _frame(self, content: bytes) -> None:
        packed = self._packer.compress(content)
        self._file.write(packed)
        self._entries.append((len(packed), len(content), _checksum(content)))

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        self._frame(tokens)
        self._ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens += len(tokens) // 4

    def close(self) -> None:
        self._frame(np.array(self._ids, dtype="<i8").tobytes())
        table = np.array(self._entries, dtype=_ENTRY).tobytes()
        footer = np.array([len(self._entries)], dtype="<u4").tobytes() + bytes([CHECKSUMS]) + np.array([SEEKABLE], dtype="<u4").tobytes()
        self._file.write(np.array([SKIPPABLE, len(table) + len(footer)], dtype="<u4").tobytes() + table + footer)
        self._file.close()


class TokenFile:
    """Reads single documents of one file."""

    def __init__(self, path: str):
        system, place = _opened(path)
        self._file = system.open_input_file(place)
        size = self._file.size()
        self._file.seek(size - 9)
        footer = self._file.read(9)
        count, magic = int.from_bytes(footer[:4], "little"), int.from_bytes(footer[5:], "little")
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self._file.seek(size - 9 - _ENTRY.itemsize * count)
        self._entries = np.frombuffer(self._file.read(_ENTRY.itemsize * count), dtype=_ENTRY)
        self._places = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        self._unpacker = zstandard.ZstdDecompressor()
        self.ids = np.frombuffer(self._content(count - 1), dtype="<i8")
        #: How many tokens of the file come before each document.
        self.starts = np.concatenate([[0], np.cumsum(self._entries["size"][:-1], dtype=np.int64) // 4])[:-1]

    def _content(self, frame: int) -> bytes:
        self._file.seek(int(self._places[frame]))
        content = self._unpacker.decompress(self._file.read(int(self._entries["packed"][frame])), max_output_size=int(self._entries["size"][frame]))
        if _checksum(content) != self._entries["checksum"][frame]:
            raise ValueError(f"frame {frame} is damaged")
        return content

    def __len__(self) -> int:
        return len(self.ids)

    def tokens(self, place: int) -> bytes:
        """Token ids of the document at ``place``, as little-endian unsigned 32-bit integers."""
        return self._content(place)

    def close(self) -> None:
        self._file.close()


@dataclass(frozen=True)
class TokenFiles:
    """A set of files in document order: ``files`` has their path, ``first`` (tokens before the file) and counts."""

    files: DataFrame

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """``(doc_id, start, tokens)`` of all documents, or of those whose ids ``wanted`` lists.

        ``start`` counts the tokens of all documents before it, ``tokens`` holds the ids as
        little-endian unsigned 32-bit integers.  Only frames of wanted documents are decompressed.
        """
        files = self.files.select("path", "first", F.lit(None).cast("array<long>").alias("ids"))
        if wanted is not None:
            near = F.col("id").between(F.col("low"), F.col("high"))
            ids = wanted.select(F.coalesce(F.col(wanted.columns[0]).cast("long"), F.lit(NO_ID)).alias("id")).distinct()
            files = ids.join(F.broadcast(self.files), near).groupBy("path", "first").agg(F.collect_list("id").alias("ids"))
        count = max(1, self.files.count())
        return files.repartition(count, "path").mapInArrow(_read, "doc_id long, start long, tokens binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["path"])
            places = range(len(file)) if row["ids"] is None else np.flatnonzero(np.isin(file.ids, row["ids"]))
            rows, held = [], 0
            for k in places:
                tokens = file.tokens(k)
                rows.append((None if file.ids[k] == NO_ID else int(file.ids[k]), row["first"] + int(file.starts[k]), tokens))
                held += len(tokens)
                if held > 4_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
            file.close()
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> TokenFiles:
    """Tokenize whole texts and write them into ``folder`` in ascending order of their ids.

    ``tokenizer_file`` is a byte-level vocabulary for the ``tokenizers`` library; ``end_id``
    closes every document.  Documents are dealt to files by range, so the files follow each
    other.  A task that runs again writes a file of its own, and only the files of finished
    tasks are listed in the result.  Null texts are empty; rows without an id come first, and
    rows that repeat an id stay side by side.  Other columns are ignored.  Executors reach
    ``folder`` through Arrow's file systems.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part = None, TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06}-{uuid.uuid4().hex}.zst"
        encode, end = _vocabulary(tokenizer_file), np.array([end_id], dtype="<u4").tobytes()
        low = high = NO_ID
        for batch in batches:
            for first, stop in text_slices(batch["text"]):
                for doc_id, text in zip(*(batch[name].slice(first, stop - first).to_pylist() for name in ("id", "text"))):
                    if writer is None:
                        writer, low = TokenFileWriter(path), NO_ID if doc_id is None else doc_id
                    writer.add(doc_id, encode(text or "") + end)
                    high = NO_ID if doc_id is None else doc_id
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "low": low, "high": high, "total": writer.tokens}])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # The text's hash deals out rows that share an id.
    order = ["id", F.xxhash64("text")]
    written = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "part long, path string, low long, high long, total long")
    files = stored(written, "token-files")
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return TokenFiles(stored(files.withColumn("first", before), "token-files"))
