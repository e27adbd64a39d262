"""Repeated runs, token files and ranked search against plain versions on small made-up tables, odd rows included."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from changelake.llm import ranked_search, token_files, word_tokens
from changelake.llm.word_periods import repeated_runs, word_runs
from changelake.llm.words import words_of

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCUMENT = "doc_id long, text string, source string, id string, start int, rank int"


def repetitive_words(rng, length):
    words = []
    while len(words) < length:
        unit = rng.choices("abcdefghij"[: rng.choice([1, 2, 3, 10])], k=rng.randint(1, 40))
        words += (unit * rng.randint(1, 9))[: rng.randint(1, 400)]
    return words


def plain_runs(words):
    """Every maximal stretch that repeats with a period, tried one period after the other."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = ["\n ".join(repetitive_words(rng, rng.choice([3, 40, 300]))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "é É e", "x " * 30_000, texts[0], texts[0], "Ab-ab AB,ab <|endoftext|> ab", " ".join(f"w{i}" for i in range(2500)) + " ab" * 9]
    return spark.createDataFrame([(i, t, "s", "clash", 1, 2) for i, t in enumerate(texts)] + [(3, texts[3], "s", "", 0, 0), (None, "ab cd", "s", "", 0, 0)], DOCUMENT)


def test_runs_equal_a_search_period_by_period(docs):
    got = {(r.doc_id, r.collapsed): r for r in repeated_runs(docs).collect()}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = plain_runs(words) if len(words) < 20_000 else [(0, 30_000, 1)]
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        found = got[row.doc_id, " ".join(w for i, w in enumerate(words) if i not in repeated)]
        assert (found.n_words, [tuple(r) for r in found.runs]) == (len(words), runs)
    assert repeated_runs(docs).count() == docs.count() and repeated_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_neighbouring_texts_stay_apart(seed):
    rng = random.Random(seed)
    texts = [repetitive_words(rng, rng.choice([0, 5, 50, 400])) for _ in range(5)]
    words = words_of(pa.array([" ".join(t) for t in texts]))
    runs = word_runs(words.hashes, words.bounds)
    for text, begin, end in zip(texts, words.bounds[:-1], words.bounds[1:]):
        assert [(a - begin, b - a, q) for a, b, q in runs if begin <= a < end] == plain_runs(text)


def test_token_files_are_a_round_trip(spark, docs, scratch_dir):
    files = token_files.write_token_files(docs.repartition(3), BYTES, f"{scratch_dir}/tokens", end_id=2)
    whole = tokenizers.Tokenizer.from_file(BYTES)
    want = [(r.doc_id, r.text) for r in docs.orderBy(F.asc_nulls_first("doc_id")).collect()]
    got = sorted(files.read().collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [i for i, _ in want]
    ids = [np.frombuffer(r.tokens, dtype="<u4").tolist() for r in got]
    encoded = [whole.encode(text or "", add_special_tokens=False).ids + [2] for _, text in want]
    assert Counter(map(tuple, ids)) == Counter(map(tuple, encoded)) and ids[0] == encoded[0] and ids[20:] == encoded[20:]
    assert [r.start for r in got] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    wanted = spark.createDataFrame([(7,), (3,), (None,), (999,)], "doc_id long")
    assert Counter((r.doc_id, r.start) for r in files.read(wanted).collect()) == Counter((r.doc_id, r.start) for r in got if r.doc_id in (7, 3, None))
    assert token_files.write_token_files(docs.limit(0), BYTES, f"{scratch_dir}/none", end_id=2).read().count() == 0


def test_a_damaged_frame_is_noticed_and_others_are_read(scratch_dir):
    path = f"{scratch_dir}/one.zst"
    writer = token_files.TokenFileWriter(path)
    contents = [np.arange(n, dtype="<u4").tobytes() for n in (500, 0, 700)]
    for doc_id, content in enumerate(contents):
        writer.add(doc_id, content)
    writer.close()
    with open(path, "r+b") as file:
        file.seek(20)
        byte = file.read(1)
        file.seek(20)
        # A byte of the first frame, deliberately damaged for the test.
        file.write(bytes([byte[0] ^ 255]))
    read = token_files.TokenFile(path)
    assert len(read) == 3 and read.starts.tolist() == [0, 500, 500] and [read.tokens(1), read.tokens(2)] == contents[1:]
    with pytest.raises(Exception):
        read.tokens(0)


@pytest.mark.parametrize("seed", range(30))
def test_fast_tokens_of_whole_texts_equal_the_tokenizer(seed):
    rng = random.Random(seed)
    parts = [" ", " ", "\n", "\t", "a", "bc", "don't", "é", "　", "\x85", "12", "!", "<|endoftext|>", "\r\n", "日本", "'S"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(50)]
    whole, fast = tokenizers.Tokenizer.from_file(BYTES), word_tokens.SpacedBpe(BYTES)
    assert [np.frombuffer(fast(t), dtype="<u4").tolist() for t in texts] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def plain_ranking(docs, items, top):
    """Scores of every document for every item, from the definition."""
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, own in counted:
            norm = 75 + 25 * sum(own.values()) * documents // total
            parts = [n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * norm)) for t, n in terms(text).items() if t in own]
            if sum(parts) > 0:
                scores.append((-sum(parts), math.inf if doc_id is None else doc_id))
        found += [(item, rank, None if doc_id == math.inf else doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize("block_terms", [16_384, 3])
def test_search_equals_scoring_everything(spark, docs, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "BUCKET_VECTORS", 4)
    items = [(1, "a b b c"), (2, "AB é w77 w78"), (3, None), (4, "zz ?"), (5, "a b c d e f g h i j w1 w2 w3 ab x"), (5, "one")]
    table = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, score int")
    got = ranked_search.ranked_search(docs, table, top=5).collect()
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], items, 5)
    assert Counter(map(tuple, got)) == Counter(want) and len(want) == 15
    assert ranked_search.ranked_search(docs.limit(0), table).count() == 0 and ranked_search.ranked_search(docs, table.limit(0)).count() == 0
