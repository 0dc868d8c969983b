"""The document operators as queries over a folder of tables.

Each function takes the session and a folder with ``documents.parquet`` and,
where needed, ``benchmark.parquet`` or ``labels.parquet``, and returns one row
per document, or per match of a search. Vocabulary files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (alignment, decontamination, exact_dedup, fingerprints, mixing, quality, ranked_search, sharding, simhash,
                           substrings, token_counts, token_files)
from tradelens.session import work_dir

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of fifty words or more
    that an earlier document has, as a digest."""
    kept = substrings.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), "component_id")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each
    document's tokens are, with a checksum."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path, with_tokens=False).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    labels = _table(spark, folder, "labels")
    drop = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    return labels.select(F.col("doc_id").alias("id"), drop.alias("drop"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: those that the quality scorer does not reject
    as insulting or as junk."""
    scores = quality.quality_scores(_table(spark, folder, "documents"), _reviews(spark, folder))
    return scores.select(F.col("id").alias("doc_id"), (F.col("score") <= 0).alias("kept"), "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of each text and the one document that stays for them."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture of sources takes from each document, and the
    output shards that get them."""
    draws = mixing.mixture_draws(_table(spark, folder, "documents"))
    return draws.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                        F.col("draws.shard").alias("shards"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document under a unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that stand in benchmark passages."""
    hits = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document after a uniform shuffle into shards
    whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_documents(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How far two tokenizers cut each document alike, and how common the
    pairs of tokens are that they put on the same bytes."""
    aligned = alignment.align_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, and how it follows an edit."""
    found = fingerprints.fingerprint_documents(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", F.base64("fingerprint").alias("fingerprint"),
                        F.base64("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    found = ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
