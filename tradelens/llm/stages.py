"""The document operators as stages of a corpus pipeline.

A stage takes the session, the documents that the one before has kept, and the
folder with the other tables. It returns documents with the same columns; the
last one adds their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import decontamination, mixing, quality, sharding, simhash
from tradelens.llm.frames import without
from tradelens.llm.queries import SHARDS, _reviews, _table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer does not reject."""
    scores = quality.quality_scores(docs, _reviews(spark, folder))
    return without(docs, scores.where("score > 0").select("id", "text_hash").distinct())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.drop_contaminated(docs, _table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture of sources: some documents once, some twice, some not. Its
    output shards lie one after the other, each in random order."""
    mixed = mixing.mix_sources(docs).repartitionByRange(mixing.OUTPUT_SHARDS, "mix_shard").sortWithinPartitions("mix_shard", "mix_order")
    return mixed.select(*(F.col(f"`{c}`") for c in docs.columns))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    return sharding.shard_documents(docs, SHARDS)
