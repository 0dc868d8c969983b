"""Reading the input tables.

Each table is one Parquet dataset ``<base>/<name>.parquet`` read with its
declared schema, so column pruning and filters reach the scan. A missing
dataset reads as an empty table: no data means no work, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.schema import FACT_COLUMNS, FACTS, TABLES


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with ``schema``; a missing path gives no rows."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """The named input tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.path(name), TABLES[name])

    def as_stored(self, name: str) -> DataFrame:
        return read_as_stored(self.spark, self.path(name), TABLES[name])


def read_as_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet dataset with the columns it actually holds (read from the
    file footers), for checks that depend on whether a column exists."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def scan_facts(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The accumulated fact table with its declared schema, optionally a
    column subset. Partition columns of a year-partitioned store are dropped."""
    df = read_table(spark, path, FACTS)
    return df.select(*(columns or FACT_COLUMNS))

