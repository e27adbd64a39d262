"""Corpus operators against brute force, round trips and held-out accuracy, odd rows included.

All texts, credentials and chats here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changelake.llm import minhash_join, projection_forest, secret_scan, sequence_packing, shard_shuffle, transcripts, word_tokens
from changelake.llm.language_id import LanguageFilter, fit_languages, identify_languages, letter_runs, ngrams
from changelake.llm.mixture import mix_sources
from changelake.llm.token_fertility import quality_rules, repeated_lines, repeated_words
from changelake.llm.url_filters import judge_urls, rule_table
from changelake.llm.words import words_of

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "r", "l") for c in ("a", "e", "i", "o", "u")]
DOCUMENT = "doc_id long, text string, lang string, source string, clash int"
BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(seed, length=120):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i % 12), "xx", f"s{i % 3}", i) for i in range(36)]
    for i in range(36, 60):
        words = prose(i % 6, 200).split()
        words[5 + i] = "changed"
        rows.append((i, " ".join(words), "xx", "s0", i))
    rows += [(60, None, None, None, None), (61, "", "xx", "s0", 0), (62, " \n ", "xx", None, 0), (63, "one", "xx", "s1", 0), (64, prose(99, 30_000), "xx", "s1", 0)]
    return spark.createDataFrame(rows, DOCUMENT)


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, width, percent):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    want = smallest_reachable(list(sets), alike)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_join.near_duplicates(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_block_links_span_all_links():
    sets = [np.unique(np.array([i // 4 * 100 + k for k in range(20)] + [900 + i], dtype=np.uint64)) for i in range(12)]
    found = minhash_join.links_between(list(range(12)), sets, list(range(12)), sets, 80)
    assert smallest_reachable(range(12), lambda a, b: (a, b) in found or (b, a) in found) == {i: i // 4 * 4 for i in range(12)}


def test_vectors_close_to_the_limit_are_found(spark):
    rng, rows = np.random.default_rng(3), []
    for i in range(600):
        a, b = rng.normal(size=(2, 32))
        a, b = a / np.linalg.norm(a), b - a * (a @ b) / (a @ a)
        angle = np.arccos(rng.uniform(0.9, 0.95))
        rows += [(2 * i, a.tolist()), (2 * i + 1, (np.cos(angle) * a + np.sin(angle) * b / np.linalg.norm(b)).tolist())]
    rows += [(5000, rows[0][1]), (5001, None), (5002, [0.0] * 32), (5003, [float("nan")] * 32)]
    vectors = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows[:1201]}
    matrix = np.stack([v / np.linalg.norm(v) for v in vectors.values()])
    want = dict(zip(vectors, (matrix @ matrix.T >= 0.9).sum(axis=1) - 1))
    got = {r.vec_id: r for r in projection_forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert all(got[i].n_links <= n for i, n in want.items())
    assert sum(got[i].n_links for i in want) >= 0.9 * sum(want.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in (5001, 5002, 5003)) and got[5000].component_id == 0


def test_vectors_link_within_each_length(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(300)] + [(300 + i, rng.normal(size=8).tolist()) for i in range(20)]
    rows += [(400, rows[3][1]), (401, rows[305][1]), (402, [x * 1.01 for x in rows[306][1]])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in projection_forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), least=0.99).collect()}
    assert {i: c for i, (n, c) in got.items() if n} == {3: 3, 400: 3, 305: 305, 401: 305, 306: 306, 402: 306}


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/x", "https://www.example.com/en/", "http://b.net/es/1?q", "http://b.net", "http://notcom/x", "http://shop.org/x/ads/1", "no address", None, "http://a.com"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    rules = rule_table(spark, [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("*/ads/*", "block")])
    got = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_only_secrets_of_few_owners_are_masked(spark):
    # Invented keys: one that ten owners copied, one that a single owner holds.
    copied, own = "9f8e7d6c5b4a39281706aabb", "0c1d2e3f4a5b69788796c5d4"
    rows = [(i, f"é key {copied} end", f"o{i}") for i in range(10)] + [(10, f"é token = {own}, more", "o1"), (11, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.scan_secrets(docs)
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert spans[0] == "hex:6:30" and spans[10] == "assign:2:34,hex:10:34" and spans[11] == ""
    texts = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, found).collect()}
    assert texts[0] == rows[0][1] and texts[10] == "é [SECRET], more" and texts[11] is None


def test_secrets_of_rows_without_an_id_are_masked(spark):
    # Invented keys.
    rows = [(None, "key 0c1d2e3f4a5b69788796c5d4 end", "a"), (None, "another key 1b2c3d4e5f60718293a4b5c6", "b"), (None, "no key in this text, which is long enough", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.scan_secrets(docs)
    assert sorted(r.spans for r in found.collect()) == ["", "hex:12:36", "hex:4:28"]
    assert {r.text for r in secret_scan.mask_secrets(docs, found).collect()} == {"key [SECRET] end", "another key [SECRET]", rows[2][1]}


def test_stages_keep_rows_without_an_id_and_one_of_repeated_rows(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(PIECES))
    rows = [(i, prose(i), "xx", "s0", 0) for i in range(40)]
    rows += [(None, prose(50), "xx", "s0", 0), (None, prose(51), "xx", "s0", 0), (None, "too short", "xx", "s0", 0), (None, prose(7), "xx", "s0", 0), rows[5], rows[5]]
    good = corpus_pipeline.keep_good_text(spark, spark.createDataFrame(rows, DOCUMENT), "")
    assert sorted(r.text for r in good.collect()) == sorted(r[1] for r in rows if r[1] != "too short")
    single = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_copy(spark, good, "").collect()]
    assert len(single) == 42 and set(single) == {(r[0], r[1]) for r in rows[:42]}


def test_packed_documents_can_be_rebuilt(spark, monkeypatch):
    import tokenizers

    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(BPE))
    texts = {1: prose(1, 9000), 2: "one", None: prose(2)}
    table = spark.createDataFrame([(i, t, "xx", "s0", 0) for i, t in [*texts.items(), (2, "one")]], DOCUMENT)
    rows = corpus_pipeline.pack_sequences(spark, table, "").collect()
    whole = tokenizers.Tokenizer.from_file(BPE)
    for doc_id, text in texts.items():
        pieces = {r.piece: bytes(r.ids) for r in rows if r.doc_id == doc_id}
        ids = np.frombuffer(b"".join(pieces[k] for k in sorted(pieces)), dtype="<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids + [1]
    assert sum(r.doc_id == 2 for r in rows) == 2 and len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_quality_rules(docs):
    words = words_of(pa.array(["a\nb\na\n\n\n", "a b c d a b c", None, "b\na b c", " a\n b\n a\na\na"]))
    assert repeated_lines(words).tolist() == [1, 0, 0, 0, 2] and repeated_words(words).tolist() == [0, 6, 0, 0, 0]
    got = {r.doc_id: r for r in quality_rules(docs, PIECES).collect()}
    assert len(got) == 65 and got[0].kept and got[64].n_words == 30_000
    assert all(got[i].base_failed and not got[i].kept for i in (60, 61, 62, 63))


def test_texts_of_sparse_classes_are_judged(spark):
    # Invented noise: few distinct words, and symbols that cost a token each.
    noise = lambda n: " ".join(f"{a}#|{b}" for a in "%$&*<>~^" for b in range(n))
    rows = [(i, prose(i), "xx", "s0", 0) for i in range(40)]
    rows += [(100, prose(100, 5000), "xx", "s0", 0), (101, noise(600), "xx", "s0", 0), (102, prose(102, 60), "yy", "s0", 0), (103, noise(30), "yy", "s0", 0), (104, noise(30), None, "s0", 0)]
    table = spark.createDataFrame(rows, DOCUMENT)
    judged = quality_rules(table, PIECES).where("not base_failed").collect()
    assert len(judged) == 45 and {r.doc_id for r in judged if not r.kept} == {101, 103, 104}
    few = quality_rules(table.where("doc_id < 3 or doc_id in (100, 101)"), PIECES).collect()
    assert {r.doc_id for r in few if not r.kept} == {101}


def test_shards_are_exact_and_repeatable(docs):
    placed = [shard_shuffle.shuffle_into_shards(rows.select("doc_id"), ["doc_id"], shards=8).collect() for rows in (docs, docs.repartition(7))]
    assert sorted(placed[0]) == sorted(placed[1])
    slots = {s: sorted(r.slot for r in placed[0] if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {8, 9}
    assert shard_shuffle.shuffle_into_shards(docs.select("doc_id").limit(0), ["doc_id"]).count() == 0


def test_packing_is_a_round_trip(docs):
    import tokenizers

    pieces = sequence_packing.token_pieces(docs, BPE, capacity=512)
    packed = sequence_packing.pack_pieces(pieces, ["doc_id", "piece"], 512).collect()
    whole = tokenizers.Tokenizer.from_file(BPE)
    for r in docs.collect():
        own = sorted((p for p in packed if p.doc_id == r.doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == whole.encode(r.text or "", add_special_tokens=False).ids + [1]
    by_sequence = {}
    for p in packed:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 512


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = Counter(rng.randint(1, 100) for _ in range(rng.randint(1, 300)))
    room, placed = Counter(), Counter()
    for size, pieces, each, first, offset in sequence_packing.plan_sequences(counts, 100):
        placed[size] += pieces
        for k in range(pieces):
            assert room[first + k // each] == offset + k % each * size
            room[first + k // each] += size
    assert placed == counts and max(room.values()) <= 100
    assert len(room) <= 1.1 * sum(s * n for s, n in counts.items()) / 100 + 2


def test_settled_sequences_follow_a_piece_that_is_set_aside():
    # 60 has many partners and none that is surely best, while 50 and 50 fill a sequence.
    counts = {60: 1, 50: 2, 25: 1, 14: 1, 13: 1, 12: 1}
    runs = sequence_packing.plan_sequences(counts, 100)
    assert runs[0] == (50, 2, 2, 0, 0)


def test_fast_tokens_equal_the_tokenizer():
    import tokenizers

    words = ["Hello,", "it's", "3rd", "naïve", "İx", "ΣΑΣ", "%%%", "a b", "<|endoftext|>", "", "ét", "日本語", "x1y2", "🙂", "don't.", "a\x00b"]
    whole = tokenizers.Tokenizer.from_file(BPE)
    got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in word_tokens.EndMarkedBpe(BPE)(words)]
    assert got == [whole.encode(w, add_special_tokens=False).ids for w in words]


@pytest.mark.parametrize("remembered", [48_000_000, 0])
def test_tokens_of_distinct_words_equal_whole_texts(monkeypatch, remembered):
    import sentencepiece
    import tokenizers

    monkeypatch.setattr(word_tokens, "REMEMBERED_BYTES", remembered)
    rng, parts = random.Random(8), ["Hello, ", "it's ", "é ", "\n\n", " \t", "%% ", "日本語", "x1 ", "ΣΑΣ ", "\u3000", "aé" * 40 + " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(60)]
    pieces, whole = sentencepiece.SentencePieceProcessor(model_file=PIECES), tokenizers.Tokenizer.from_file(BPE)
    by_word = lambda text: [i for word in re.findall(r"[^\x20\x09-\x0D]+", text) for i in pieces.encode(word)]
    encode_pieces = lambda words: [np.array(ids, dtype="<u4").tobytes() for ids in pieces.encode(words)]
    for encode, plain in ((word_tokens.EndMarkedBpe(BPE), lambda t: whole.encode(t, add_special_tokens=False).ids), (encode_pieces, by_word)):
        memory = word_tokens.WordMemory(encode)
        for part in (texts[:20], texts[20:40], texts[:40], texts[40:], []):
            ids, bounds = memory.tokens(words_of(pa.array(part, pa.string())))
            assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [plain(t) for t in part]


def test_counts_per_shard_follow_the_exact_distribution():
    rng, draws = np.random.default_rng(1), 20_000
    chance = lambda k: math.comb(7, k) * math.comb(9, 6 - k) / math.comb(16, 6)
    found = Counter(shard_shuffle.hypergeometric(rng, 7, 9, 6) for _ in range(draws))
    assert all(abs(found[k] / draws - chance(k)) < 5 * math.sqrt(chance(k) / draws) for k in range(7))
    large = [shard_shuffle.hypergeometric(rng, 10**13, 7 * 10**13, 8 * 10**6) for _ in range(400)]
    assert abs(np.mean(large) - 10**6) < 5 * 935 / 20 and 800 < np.std(large) < 1080
    assert [shard_shuffle.hypergeometric(rng, *x) for x in ((0, 5, 3), (5, 0, 3), (4, 4, 8), (3, 2, 0))] == [0, 3, 4, 0]
    matrix = shard_shuffle.communication_matrix([3, 0, 50, 10**10], 3, 1)
    assert matrix.sum(axis=1).tolist() == [3, 0, 50, 10**10] and np.ptp(matrix.sum(axis=0)) <= 1


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    rows = spark.range(3000).select(F.when(F.col("id") >= 2000, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.when(F.col("id") < 1000, "a").otherwise("b").alias("source"))
    mixed = mix_sources(rows, weights={"a": 1 / 6, "b": 5 / 6})
    left = {r.source: r["count"] for r in mixed.where("doc_id is null").groupBy("source").count().collect()}
    assert 400 < left["a"] < 600 and 1100 < left["b"] < 1400


def test_repeated_rows_are_compared_once(spark):
    rows = [(1, prose(1)), *[(2, prose(1) + " more")] * 40, *[(3, prose(3))] * 5]
    texts = spark.createDataFrame(rows, "id long, text string")
    assert sorted(r.id for r in minhash_join._one_text_each(texts).collect()) == [1, 2, 3]
    got = Counter((r.id, r.component_id, r.kept) for r in minhash_join.near_duplicates(texts, id_column="id").collect())
    assert got == {(1, 1, True): 1, (2, 1, False): 40, (3, 3, True): 5}


def test_mixture_reaches_weights(spark):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 8000, "big").when(F.col("id") < 8990, "small").alias("source"))
    mixed = {r.source: r["count"] for r in mix_sources(rows, weights={"big": 0.5, "small": 0.5}).groupBy("source").count().collect()}
    assert set(mixed) == {"big", "small"} and all(abs(n - 4500) < 450 for n in mixed.values())
    assert mix_sources(rows.limit(0)).count() == 0


def test_language_accuracy(spark):
    alphabets = {"aa": WORDS, "bb": [w[::-1] + "x" for w in WORDS]}
    rows = [(i, " ".join(random.Random(i).choices(alphabets[lang], k=30)), lang) for i in range(200) for lang in ("aa", "bb")]
    known = spark.createDataFrame(rows[:200], "doc_id int, text string, lang string")
    model = fit_languages(known)
    judged = identify_languages(spark.createDataFrame(rows[200:] + [(900, None, "und"), (901, "12 !", "und")], known.schema), model)
    assert judged.where("lang <> lang_pred").count() == 0


def test_more_languages_than_bits_in_a_mask():
    profiles = {f"l{k:03}": np.unique(ngrams(letter_runs(prose(k, 3) + chr(0x4E00 + k) * 9))) for k in range(130)}
    model = LanguageFilter.build(profiles)
    assert [model.decide(chr(0x4E00 + k) * 9)[0] for k in (0, 63, 64, 129)] == ["l000", "l063", "l064", "l129"]


def test_roles_are_recovered_without_some_markers(spark):
    texts = [f"User: {prose(i, 6)}?\nAssistant: {prose(i + 500, 60)}.\n{'User: ' if i % 4 else ''}{prose(i + 900, 6)}?\nAssistant: {prose(i, 70)}." for i in range(60)]
    chats = spark.createDataFrame([(t,) for t in [*texts, None, "", " \n"]], "text string")
    parsed = transcripts.parse_transcripts(chats, transcripts.fit_roles(chats)).collect()
    right = sum([t.role for t in r.turns] == ["user", "assistant"] * 2 for r in parsed)
    assert right >= 54 and sum(r.rendered == "" for r in parsed) == 3


def test_checksum_of_tokens_is_little_endian(docs):
    row = sequence_packing.token_pieces(docs.where("doc_id = 61"), BPE).select("ids", F.crc32("ids").alias("crc")).first()
    assert bytes(row.ids) == b"\x01\0\0\0" and row.crc == zlib.crc32(b"\x01\0\0\0")
