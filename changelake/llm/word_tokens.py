"""Tokenizing through distinct words.

These tokenizers never merge across white space, so a text's tokens are its words'
tokens in order.  Words repeat: each is tokenized once per task, which is several
times faster than whole texts and gives the same tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
import tokenizers

from changelake.llm.words import TextWords

#: Bytes of tokens that a task remembers; beyond it the memory starts anew.
REMEMBERED_BYTES = 48_000_000


class WordMemory:
    """Remembers the tokens of a task's words; ``encode`` gives those of new words, as little-endian 32-bit ids.

    Words are known by their 64-bit hashes, so the memory is a few arrays, whatever the words' length.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, dtype=np.uint64)
        self._begins = self._sizes = np.empty(0, dtype=np.int64)
        self._ids = np.empty(0, dtype="<u4")

    def _learn(self, hashes: np.ndarray, tokens: list[bytes]) -> None:
        sizes = np.array([len(ids) // 4 for ids in tokens], dtype=np.int64)
        begins = len(self._ids) + np.cumsum(sizes) - sizes
        places = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._begins, self._sizes = np.insert(self._begins, places, begins), np.insert(self._sizes, places, sizes)
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(tokens), dtype="<u4")])

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.ones(len(hashes), dtype=bool)
        return self._hashes[np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)] != hashes

    def tokens(self, words: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each text's ids begin (and the last end)."""
        distinct, first, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
        if self._ids.nbytes + 24 * len(self._hashes) > REMEMBERED_BYTES:
            self._forget()
        new = np.flatnonzero(self._unknown(distinct))
        if len(new):
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            content = words.data.tobytes()
            self._learn(distinct[new], self._encode([content[a:b].decode("utf-8", "replace") for a, b in spans]))
        known = np.searchsorted(self._hashes, distinct)[codes]
        sizes = self._sizes[known]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._begins[known] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return ids, bounds[words.bounds]


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class EndMarkedBpe:
    """The tokens of words under a byte-pair vocabulary whose last pieces carry an end mark.

    Reads a ``tokenizers`` file of that kind.  With a zero byte in place of the mark, all
    words are one text for ``tiktoken``, which applies the same merges several times
    faster.  Words that may hold a special token go through ``tokenizers`` itself.
    """

    MARK = "</w>"

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        self._whole = tokenizers.Tokenizer.from_file(tokenizer_file)
        self._parts = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {token["content"] for token in content["added_tokens"]}
        byte_of = _byte_letters()
        ranks = {}
        for token, number in content["model"]["vocab"].items():
            if token not in special:
                marked = token.endswith(self.MARK) and token != self.MARK
                ranks[bytes(byte_of[c] for c in token.removesuffix(self.MARK if marked else "")) + b"\0" * marked] = number
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._ends[[number for piece, number in ranks.items() if piece.endswith(b"\0")]] = True

    def __call__(self, words: list[str]) -> list[bytes]:
        parts = []
        for word in words:
            # The file's own rule lowers letter by letter, so a last sigma keeps its usual form.
            low = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            parts.append([low] if low.isalpha() else [] if "<|" in low or "\0" in low else self._parts.findall(low))
        ids = np.array(self._fast.encode_ordinary("".join(f"{part}\0" for own in parts for part in own)), dtype="<u4")
        ends = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1]) * 4
        last, joined = np.cumsum([len(own) for own in parts]), ids.tobytes()
        found = [joined[ends[to - len(own)] : ends[to]] for own, to in zip(parts, last)]
        for k, word in enumerate(words):
            if not parts[k] and word:
                found[k] = np.array(self._whole.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return found


class SpacedBpe:
    """The tokens of whole texts under a byte-level vocabulary whose pieces begin with the space before a word.

    Reads a ``tokenizers`` file of that kind.  Its pieces are ranks for ``tiktoken``, which
    applies the same merges several times faster.  Texts that may hold a special token go
    through ``tokenizers`` itself.
    """

    #: How these vocabularies cut a text before merging: English endings, letters, digits, others, white space.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, tokenizer_file: str):
        self._whole = tokenizers.Tokenizer.from_file(tokenizer_file)
        byte_of, special = _byte_letters(), {token.content for token in self._whole.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[c] for c in piece): number for piece, number in self._whole.get_vocab().items() if piece not in special}
        self._special = special
        self._fast = tiktoken.Encoding("texts", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self._special):
            ids = self._whole.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()
