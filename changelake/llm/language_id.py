"""Language identification with a Bloom filter that answers for all languages at once.

Each slot of the filter is a bit mask with one bit per language.  Looking an n-gram up
means combining the masks of its slots: the bits left are the languages whose profile
holds the n-gram.  A text's hits per language, less those expected by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.words import mix, windows

SLOTS, HASHES = 1 << 18, 2
NGRAMS = (2, 3, 4)
#: Labelled texts per language that a fit reads, and n-grams per language profile.
SAMPLE_TEXTS, PROFILE_NGRAMS = 2000, 6000
UNKNOWN = "und"
_SLICE = 1 << 20
_letters: list[np.ndarray] = []


def letter_runs(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text, with everything but letters as 0, and a 0 at both ends."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(_letters[0][points], points, 0).astype(np.uint64)


def ngrams(points: np.ndarray) -> np.ndarray:
    """Hashes of all n-grams that hold a letter and no gap inside."""
    found = []
    for width in NGRAMS:
        if len(points) >= width:
            gaps = np.concatenate([[0], np.cumsum(points == 0)])
            inside = gaps[width - 1 : -1] - gaps[1 : len(gaps) - width + 1] if width > 2 else np.zeros(len(points) - 1, dtype=int)
            edges = (points[: len(points) - width + 1] > 0) | (points[width - 1 :] > 0) | (width > 2)
            found.append(windows(points + np.uint64(width << 32), width)[(inside == 0) & edges])
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(mix(grams + np.uint64(k)) % np.uint64(SLOTS)).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageFilter:
    """Languages, their masks by slot (one row per 64 languages), and the chance that an absent n-gram seems present."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(profiles)
        masks = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
        for k, language in enumerate(languages):
            for slots in _slots(profiles[language]):
                masks[k // 64, slots] |= np.uint64(1 << k % 64)
        filled = np.array([np.count_nonzero(masks[k // 64] & np.uint64(1 << k % 64)) / SLOTS for k in range(len(languages))])
        return cls(languages, masks, filled**HASHES)

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share of known n-grams, and its lead over the next one (0 to 1)."""
        points = letter_runs(text)
        if not points.any() or not self.languages:
            return UNKNOWN, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(points), _SLICE):
            grams = ngrams(points[start : start + _SLICE + max(NGRAMS) - 1])
            first, second = _slots(grams)
            total += len(grams)
            for row, masks in enumerate(self.masks):
                kinds, counts = np.unique(masks[first] & masks[second], return_counts=True)
                for bit in range(min(64, len(self.languages) - 64 * row)):
                    hits[64 * row + bit] += counts[(kinds >> np.uint64(bit)) & np.uint64(1) == 1].sum()
        share = np.clip((hits / max(total, 1) - self.chance) / (1 - self.chance), 0, 1)
        order = np.argsort(-share, kind="stable")
        best = share[order[0]]
        next_best = share[order[1]] if len(order) > 1 else 0.0
        return self.languages[order[0]], float((best - next_best) / best) if best > 0 else 0.0


def _distinct_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, text in zip(batch["language"], batch["text"]):
            grams = np.unique(ngrams(letter_runs(text)))
            yield pd.DataFrame({"language": language, "gram": grams.view(np.int64)})


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageFilter:
    """Learn each language's n-grams: those that most of its sampled texts hold.

    The sample is ``SAMPLE_TEXTS`` texts per language, the lowest by hash; rows without
    text or language teach nothing, and equal texts teach once.
    """
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).where("language is not null and text is not null")
    # A cut by hash leaves about twice the sample, whatever a language's size; equal texts have equal hashes and count once.
    limits = rows.groupBy("language").agg(F.count("*").alias("texts"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language, fewer than the model itself holds.
    near = rows.join(F.broadcast(limits), "language").withColumn("chance", chance).where(F.col("chance") * F.col("texts") < 2 * SAMPLE_TEXTS).drop("texts").dropDuplicates(["language", "chance"])
    lowest = near.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("chance"))).where(F.col("place") <= SAMPLE_TEXTS)
    grams = lowest.select("language", "text").mapInPandas(_distinct_ngrams, "language string, gram long")
    held = grams.groupBy("language", "gram").agg(F.count("*").alias("texts")).withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy(F.desc("texts"), "gram")))
    profiles = held.where(F.col("place") <= PROFILE_NGRAMS).select("language", "gram").toPandas()
    return LanguageFilter.build({language: group["gram"].to_numpy().view(np.uint64) for language, group in profiles.groupby("language")})


def identify_languages(docs: DataFrame, model: LanguageFilter, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, judged from the whole text alone.

    A null text, or one without a letter, is ``und`` with score 0.  Ties go to the
    language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.decide(t) for t in texts], columns=["lang_pred", "score"])

    judged = docs.withColumn("__judged", decide(F.col(text_column)))
    return judged.withColumns({"lang_pred": F.col("__judged.lang_pred"), "score": F.col("__judged.score")}).drop("__judged")
