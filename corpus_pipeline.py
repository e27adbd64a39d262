"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage
before it kept.  Between stages the documents are written as Parquet under the shared
folder of ``spark.checkpoint.dir`` and read again; a stage's other tables are removed
once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.jobs import packed_tokens, tokenizer_file
from changelake.llm.minhash_join import near_duplicates
from changelake.llm.mixture import mix_sources
from changelake.llm.secret_scan import mask_secrets, scan_secrets
from changelake.llm.tables import stored, written
from changelake.llm.token_fertility import quality_rules
from changelake.sources.tables import read_table
from changelake.workspace import new_work_dir, passing_tables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    # The verdict follows from text and language, so their hash finds it for rows without an id too.
    keyed = docs.withColumn("__key", F.xxhash64("text", "lang"))
    judged = quality_rules(keyed, tokenizer_file("piece_bpe_32k.model"), id_column="__key")
    return keyed.join(judged.where("kept").select("__key"), "__key", "left_semi").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity of 0.8.

    Rows without an id, or with one that other rows have too, go by a hash of their text
    above 2^62, so that a document with an id of its own is kept rather than they.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("__again")), "repeated")
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = docs.join(repeated, "doc_id", "left").withColumn("__own", F.col("doc_id").isNotNull() & F.col("__again").isNull())
    keyed = keyed.withColumn("__key", F.when(F.col("__own"), F.col("doc_id")).otherwise(by_text))
    grouped = near_duplicates(keyed, id_column="__key")
    kept = keyed.join(grouped.where("kept").select("__key"), "__key", "left_semi")
    return kept.where("__own").unionByName(kept.where("not __own").dropDuplicates(["__key"])).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live; every document stays."""
    masked = mask_secrets(docs, scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that no source dominates, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their tokens into sequences of 4096."""
    return packed_tokens(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("secrets", hide_secrets),
    ("source mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces with their tokens."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = new_work_dir(spark, name.replace(" ", "-"))
        with passing_tables(spark):
            docs = written(stage(spark, docs, sf_dir), result)
    return docs
