"""Quality rules from word counts and from how a public tokenizer cuts a text.

Prose of a language costs a steady number of tokens.  Tables, symbol noise, shouting
and wrongly decoded text cost more, fall back to single bytes, or use few distinct
tokens.  Bands around each language's own middle turn that into a verdict.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored
from changelake.llm.word_tokens import WordMemory
from changelake.llm.words import TextWords, mix, span_hashes, text_slices, windows, word_spans, words_of

_IS_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])
_LINE_FEED = np.arange(256) == ord("\n")
MEASURES = ["characters_per_token", "byte_share", "token_entropy"]
#: How many standard deviations (estimated from the median distance) a measure may lie on its bad side.
BAND_WIDTHS = {"characters_per_token": 6.0, "byte_share": 6.0, "token_entropy": 4.0}
#: Least standard deviation taken, so that a language made of copies keeps a band: a share of the middle, and an amount.
LEAST_SHARE, LEAST_BYTES = 0.01, 0.01
#: Texts that a group needs to have bands of its own; in a table of fewer texts the least deviation grows as they get fewer.
LEAST_TEXTS = 30
FEATURES = "id long, language string, script string, length_class int, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, characters_per_token double, byte_share double, token_entropy double"


@lru_cache(maxsize=4)
def _pieces(model_file: str) -> tuple[Callable[[list[str]], list[bytes]], np.ndarray]:
    """A SentencePiece file's encoder of words, and which of its ids are single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encode = lambda words: [np.array(ids, dtype="<u4").tobytes() for ids in model.encode(words, num_threads=1)]
    return encode, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _again(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes their text has twice or more, and which of them are not the first."""
    own = mix(hashes + mix(text.astype(np.uint64)))
    _, first, where, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(own), dtype=bool)
    later[first] = False
    return count[where] > 1, later


def repeated_lines(words: TextWords) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    starts, ends = word_spans(words.data, _LINE_FEED)
    held = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[held], ends[held]
    text = np.searchsorted(words.places, starts, side="right") - 1
    _, later = _again(span_hashes(words.data, starts, ends), text)
    return np.bincount(text[later], minlength=len(words.bounds) - 1)


def repeated_words(words: TextWords) -> np.ndarray:
    """Per text, the words inside three-word windows that the text has twice or more."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.empty(0, dtype=int)
    twice, _ = _again(windows(words.hashes, 3)[starts], text[starts])
    covered = np.zeros(len(text), dtype=bool)
    for k in range(3):
        covered[starts[twice] + k] = True
    return _per_text(covered, words.bounds)


def token_entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the entropy in nats of its token ids."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys, count = np.unique((text << 32) | ids, return_counts=True)
    share = count / np.diff(bounds)[keys >> 32]
    return np.bincount(keys >> 32, weights=-share * np.log(share), minlength=len(bounds) - 1)


def _measure(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    encode, is_byte = _pieces(model_file)
    memory = WordMemory(encode)
    names = [field.split()[0] for field in FEATURES.split(", ")]
    for batch in batches:
        for start, end in text_slices(batch["text"]):
            part = batch.slice(start, end - start)
            words = words_of(part["text"])
            ids, bounds = memory.tokens(words)
            letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            characters = _per_text(letters[words.ends] - letters[words.starts], words.bounds)
            n_tokens = np.diff(bounds)
            counts = [np.diff(words.bounds), characters, _per_text(_IS_SYMBOL[words.data], words.places), repeated_lines(words), repeated_words(words)]
            one = np.maximum(n_tokens, 1)
            measures = [characters / one, _per_text(is_byte[ids], bounds) / one, token_entropy(ids, bounds)]
            length_class = np.ceil(np.log2(n_tokens + 1.0)).astype(np.int32)
            columns = [pa.array(length_class), *(pa.array(c.astype(np.int64)) for c in counts), *(pa.array(m, mask=n_tokens == 0) for m in measures)]
            yield pa.RecordBatch.from_arrays([part["id"], part["language"], part["script"], *columns], names)


def _script(text: Column) -> Column:
    """The script of the text's first letter."""
    found = [F.when(F.regexp_extract(text, r"(\p{L})", 1).rlike(rf"\p{{Is{name}}}"), F.lit(f"script:{name}")) for name in ("Latin", "Cyrillic", "Greek", "Arabic", "Han")]
    return F.coalesce(*found, F.lit("script:other"))


def _in_groups(rows: DataFrame) -> DataFrame:
    """Each row once per group it belongs to: its language by length, its language, its script, and all texts."""
    names = ["language", "language", "script", F.lit("")]
    groups = (F.struct(F.lit(level).alias("level"), (F.col(n) if isinstance(n, str) else n).alias("group")) for level, n in enumerate(names))
    return rows.select("*", F.inline(F.array(*groups)))


def language_bands(measured: DataFrame) -> DataFrame:
    """Middle and median distance of each measure for every language, script and length class in the table.

    They come from texts that pass the word rules.  Entropy rises with length, so texts
    are compared with texts of up to twice their tokens.  Where a language has too few
    of those, its nearest length class that has enough stands in, then the whole
    language, the script, and all texts.  Half a text has at most ln 2 less entropy
    than the whole, so the middle falls by that much per class where longer texts stand in.
    """
    key, texts = ["level", "group", "part"], _in_groups(measured.where("not base_failed")).withColumn("part", F.when(F.col("level") == 0, F.col("length_class")).otherwise(-1))
    middles = texts.groupBy(*key).agg(F.count("*").alias("texts"), F.percentile_approx("length_class", 0.5, 1000).alias("middle_class"), *(F.percentile_approx(m, 0.5, 1000).alias(f"{m}_middle") for m in MEASURES))
    middles = stored(middles.where((F.col("texts") >= LEAST_TEXTS) | (F.col("level") == 3)), "middles")
    spreads = (F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_middle")), 0.5, 1000).alias(f"{m}_spread") for m in MEASURES)
    bands = texts.join(middles, key).groupBy(*key).agg(*spreads).join(middles, key)

    own = ["language", "script", "length_class"]
    steps = F.col("middle_class") - F.col("length_class")
    values = [c for c in bands.columns if c not in key]
    nearest = F.min_by(F.struct(*values), F.struct("level", F.abs(steps), "middle_class")).alias("band")
    chosen = _in_groups(measured.select(*own).distinct()).join(bands, ["level", "group"]).groupBy(*own).agg(nearest).select(*own, "band.*")
    return chosen.withColumn("token_entropy_middle", F.col("token_entropy_middle") - math.log(2) * F.greatest(steps, F.lit(0)))


def quality_rules(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Judge every whole text by word rules and by its tokenizer fertility.

    One row per input row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or more than
    half of them in repeated three-word windows), ``kept``, and the three measures
    (null without a token).  ``kept`` is false for texts that fail the word rules or
    that lie beyond a band: few characters per token, many single bytes, or few
    distinct tokens.  Bands belong to a language and a length class and come from all
    its texts that pass the word rules; a class of few texts takes the band of the
    nearest larger group, so every text is judged.  Rows without a language share bands
    by script.  Null texts have no words and fail.
    """
    script = _script(F.coalesce(F.col(text_column), F.lit("")))
    language = F.coalesce(F.col(language_column).cast("string"), script)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), language.alias("language"), script.alias("script"), F.col(text_column).alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(texts.mapInArrow(lambda batches: _measure(batches, model_file), FEATURES).withColumn("base_failed", failed), "measures")
    bands = stored(language_bands(measured), "bands")

    def beyond(measure: str, side: int) -> Column:
        middle, few = F.col(f"{measure}_middle"), F.greatest(LEAST_TEXTS / F.col("texts"), F.lit(1.0))
        deviation = F.greatest(1.4826 * F.col(f"{measure}_spread"), few * (F.lit(LEAST_BYTES) if measure == "byte_share" else LEAST_SHARE * middle))
        return F.coalesce(side * (F.col(measure) - middle) > BAND_WIDTHS[measure] * deviation, F.lit(False))

    odd = beyond("characters_per_token", -1) | beyond("byte_share", 1) | beyond("token_entropy", -1)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.join(bands, ["language", "script", "length_class"], "left").select(F.col("id").alias(id_column), *counts, "base_failed", (~F.col("base_failed") & ~odd).alias("kept"), *MEASURES)
