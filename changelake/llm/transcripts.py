"""Speaker roles of plain-text transcripts, by a hidden Markov model over lines.

Transcripts mark speakers in many ways, or forget to.  Each line is seen as a speaker
marker, a length and its punctuation; the hidden state is who speaks and whether the
line opens a turn.  The Viterbi path gives the roles, and turns are then rendered in one
canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: A state is a role that opens a turn (even) or goes on with it (odd).
STATES = 2 * len(ROLES)
#: Names that introduce a speaker, by role.
SPEAKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|question|q|me",
    "assistant": "assistant|ai|bot|agent|answer|a|response",
}
MARKER = re.compile(r"^\s*(?:[#*\[<]+\s*)?(?:" + "|".join(f"(?P<{role}>{names})" for role, names in SPEAKERS.items()) + r")\s*(?:[\]>*]+\s*:?|:\**)\s*", re.IGNORECASE)
#: Values of each feature: marker (none or a role), words in the line (empty, up to 4, 8, 16, 32, 64, more), last character.
FEATURES = (1 + len(ROLES), 7, 4)
OPEN_TURN, CLOSE_TURN = "<|{role}|>\n", "\n<|end|>\n"


@dataclass
class RoleModel:
    """Log probabilities of the first state, of the next state, and of each feature's value in a state."""

    first: np.ndarray
    following: np.ndarray
    features: list[np.ndarray]

    @classmethod
    def untrained(cls) -> RoleModel:
        """Markers mean what they say, turns change speaker, and all else is open."""
        following, marker = np.full((STATES, STATES), 1e-6), np.full((STATES, FEATURES[0]), 0.01)
        for role in range(len(ROLES)):
            opens, goes_on = 2 * role, 2 * role + 1
            marker[opens, [0, role + 1]], marker[goes_on, 0] = (0.2, 0.8), 1.0
            for state in (opens, goes_on):
                following[state, goes_on] = 0.5
                following[state, [2 * r for r in range(1, len(ROLES)) if r != role]] = 0.5 if role else 0.25
        return cls.from_counts(np.tile([1.0, 1e-6], len(ROLES)), following, [marker, *(np.ones((STATES, n)) for n in FEATURES[1:])], 0.0)

    @classmethod
    def from_counts(cls, first: np.ndarray, following: np.ndarray, features: list[np.ndarray], smoothing: float = 0.5) -> RoleModel:
        def log_share(counts: np.ndarray) -> np.ndarray:
            return np.log((counts + smoothing) / (counts + smoothing).sum(axis=-1, keepdims=True))

        return cls(log_share(first), log_share(following), [log_share(f) for f in features])

    def states(self, seen: np.ndarray) -> np.ndarray:
        """The most likely states for lines with the given features (Viterbi)."""
        fit = sum(table[:, seen[:, k]] for k, table in enumerate(self.features)).T
        score, back = self.first + fit[0], np.zeros((len(seen), STATES), dtype=np.int8)
        for line in range(1, len(seen)):
            reach = score[:, None] + self.following
            back[line] = reach.argmax(axis=0)
            score = reach.max(axis=0) + fit[line]
        path = np.zeros(len(seen), dtype=np.int64)
        path[-1] = score.argmax()
        for line in range(len(seen) - 1, 0, -1):
            path[line - 1] = back[line, path[line]]
        return path


def read_lines(text: str | None) -> tuple[list[str], np.ndarray]:
    """Lines without their speaker markers, and the features of each line."""
    lines, seen = [], []
    for line in (text or "").split("\n"):
        found = MARKER.match(line)
        content = line[found.end() :] if found else line
        words, last = len(content.split()), content.rstrip()[-1:]
        seen.append((1 + ROLES.index(found.lastgroup.lower()) if found else 0, 0 if not words else min(6, max(1, (words - 1).bit_length() - 1)), 0 if not last else 1 if last == "?" else 2 if last in ".!:;" else 3))
        lines.append(content)
    return lines, np.array(seen)


def turns(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn; a text without a visible character has none."""
    if not (text or "").strip():
        return []
    lines, seen = read_lines(text)
    found: list[tuple[str, list[str]]] = []
    for state, line in zip(model.states(seen), lines):
        role = ROLES[state // 2]
        if state % 2 == 0 or not found or found[-1][0] != role:
            found.append((role, []))
        found[-1][1].append(line)
    return [(role, "\n".join(part).strip()) for role, part in found]


def render(conversation: list[tuple[str, str]]) -> str:
    """Turns in canonical form; the form's own brackets inside a text are spaced out."""
    return "".join(OPEN_TURN.format(role=role) + text.replace("<|", "< |") + CLOSE_TURN for role, text in conversation)


def fit_roles(transcripts: DataFrame, text_column: str = "text", rounds: int = 3) -> RoleModel:
    """Train on all transcripts: find their best paths, count along them, and repeat."""
    model = RoleModel.untrained()
    shapes = [(STATES,), (STATES, STATES), *((STATES, n) for n in FEATURES)]
    for _ in range(rounds):

        def count(batches: Iterator[pd.DataFrame], model: RoleModel = model) -> Iterator[pd.DataFrame]:
            totals = [np.zeros(shape) for shape in shapes]
            for batch in batches:
                for text in batch["text"]:
                    if text and text.strip():
                        seen = read_lines(text)[1]
                        path = model.states(seen)
                        totals[0][path[0]] += 1
                        np.add.at(totals[1], (path[:-1], path[1:]), 1)
                        for k in range(len(FEATURES)):
                            np.add.at(totals[2 + k], (path, seen[:, k]), 1)
            flat = np.concatenate([t.ravel() for t in totals])
            yield pd.DataFrame({"cell": np.flatnonzero(flat), "lines": flat[flat > 0]})

        counted = transcripts.select(F.col(text_column).alias("text")).mapInPandas(count, "cell int, lines double")
        flat = np.zeros(sum(int(np.prod(shape)) for shape in shapes))
        for row in counted.groupBy("cell").agg(F.sum("lines").alias("lines")).collect():
            flat[row["cell"]] = row["lines"]
        tables = [part.reshape(shape) for part, shape in zip(np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1]), shapes)]
        model = RoleModel.from_counts(tables[0], tables[1], tables[2:])
    return model


def parse_transcripts(transcripts: DataFrame, model: RoleModel, text_column: str = "text") -> DataFrame:
    """Add ``turns`` (array of role and text) and ``rendered`` (their canonical form).

    A null text, or one without a visible character, has no turns and renders as empty.
    """

    @F.pandas_udf("turns array<struct<role:string,text:string>>, rendered string")
    def parse(texts: pd.Series) -> pd.DataFrame:
        found = [turns(text, model) for text in texts]
        return pd.DataFrame({"turns": [[{"role": r, "text": t} for r, t in one] for one in found], "rendered": [render(one) for one in found]})

    parsed = transcripts.withColumn("__parsed", parse(F.col(text_column)))
    return parsed.withColumns({"turns": F.col("__parsed.turns"), "rendered": F.col("__parsed.rendered")}).drop("__parsed")
