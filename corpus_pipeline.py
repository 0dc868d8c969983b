"""A training corpus from raw documents, in five stages.

Low-quality documents go, one of each group of near duplicates stays,
documents with benchmark passages go, sources are mixed to their target
weights, and the result is shuffled into shards of equal size. Each stage reads
what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import stages
from tradelens.session import work_dir

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.drop_benchmark_passages),
    ("mixing", stages.mix_to_weights),
    ("sharding", stages.shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
