"""Ready-made corpus jobs: each takes ``(spark, root)`` and reads whole tables under ``root``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names, which every
executor must reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.language_id import fit_languages, identify_languages
from changelake.llm.minhash_join import near_duplicates
from changelake.llm.mixture import mix_sources
from changelake.llm.projection_forest import near_vectors
from changelake.llm.ranked_search import ranked_search
from changelake.llm.secret_scan import scan_secrets
from changelake.llm.sequence_packing import pack_pieces, token_pieces
from changelake.llm.shard_shuffle import shuffle_into_shards
from changelake.llm.tables import stored
from changelake.llm.token_fertility import quality_rules
from changelake.llm.token_files import write_token_files
from changelake.llm.url_filters import BLOCKED_PATTERNS, judge_urls, rule_table
from changelake.llm.word_periods import repeated_runs
from changelake.sources.tables import read_table
from changelake.workspace import new_work_dir

SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be crawled: site rules first, then patterns of unwanted addresses."""
    rules = rule_table(spark, SITE_RULES + [(pattern, "block") for pattern in BLOCKED_PATTERNS])
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with a document's source as their owner."""
    return scan_secrets(read_table(spark, root, "documents")).drop("text_key")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word rules and tokenizer fertility of every document."""
    return quality_rules(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)


def vector_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(rows, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    return packed(read_table(spark, root, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Places of the documents' tokens in sequences of 4096, with a checksum of each piece's tokens."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack_pieces(pieces, ["doc_id", "piece"])


def packed_tokens(docs: DataFrame) -> DataFrame:
    """As ``packed``, with the tokens of each piece (little-endian unsigned 32-bit), ready for training.

    Copies of one document are equal, so any piece of each number together make it.
    """
    pieces = stored(token_pieces(docs, tokenizer_file("word_bpe_49k.json")), "pieces")
    return pack_pieces(pieces, ["doc_id", "piece"]).withColumn("ids_crc32", F.crc32("ids"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """One epoch of documents with large sources flattened by a square root."""
    return mix_sources(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document its repeated runs: how many, the longest one, and checksums of all runs and of the collapsed text."""
    found = repeated_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files and read back: where each begins, its tokens and their checksum."""
    folder = new_work_dir(spark, "tokens")
    files = write_token_files(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return files.read().select("doc_id", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their words."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
