"""Publishing the reporting datasets.

The fact store is summed once by partner and once by chapter and province code.
Both sums are written to the shared folder and keep the layout of the facts, so
the dataset builders read them instead of the store; only the metadata count
the stored rows themselves. Each dataset is written as JSON lines and as CSV in
its published order. An empty dataset writes no files.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import province_code
from tradelens.operators import reports as rp
from tradelens.schema import FACTS
from tradelens.session import cut_lineage
from tradelens.sources.store import write_csv, write_json

DATA_SOURCE = "Official monthly merchandise trade releases"


def summed_facts(facts: DataFrame, *keys: str) -> DataFrame:
    """Facts summed by month, flow and ``keys``; other columns are null."""
    sums = facts.groupBy("date", "trade_type", *keys).agg(F.sum("value_cad").alias("value_cad"))
    known = set(sums.columns)
    return sums.select(*((F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACTS))


def datasets(facts: DataFrame, chapters: DataFrame, provinces: DataFrame,
             run_time: dt.datetime, source: str = DATA_SOURCE) -> dict[str, DataFrame]:
    """The ten published datasets, each in its published order."""
    by_partner = cut_lineage(summed_facts(facts, "country_name"), "partner-sums")
    by_chapter = cut_lineage(summed_facts(facts.withColumn("province", province_code("province")), "hs2", "province"), "chapter-sums")
    desc = F.col("total").desc()
    return {
        "monthly": rp.monthly(by_chapter).orderBy("date"),
        "countries": rp.countries(by_partner).orderBy(desc, "partner"),
        "countries_monthly": rp.countries_monthly(by_partner).orderBy("date", desc, "partner"),
        "commodities": rp.commodities(by_chapter, chapters).orderBy(desc, "commodity"),
        "commodities_monthly": rp.commodities_monthly(by_chapter, chapters).orderBy("date", desc, "commodity"),
        "provinces": rp.provinces(by_chapter, provinces).orderBy(desc, "code"),
        "provinces_commodities": rp.provinces_commodities(by_chapter, chapters).orderBy(desc, "code", "hs2"),
        "provinces_monthly": rp.provinces_monthly(by_chapter, provinces).orderBy("date", desc, "code"),
        "provinces_commodities_monthly": rp.provinces_commodities_monthly(by_chapter, chapters).orderBy(
            "date", desc, "code", "hs2"),
        "metadata": rp.metadata(facts, run_time, source),
    }


def publish_datasets(facts: DataFrame, chapters: DataFrame, provinces: DataFrame, out: str,
                     run_time: dt.datetime, source: str = DATA_SOURCE) -> DataFrame:
    """Write every dataset under ``out/<format>/<name>``; returns one row per
    written dataset and format with its row count."""
    spark = facts.sparkSession
    rows = []
    for name, df in datasets(facts, chapters, provinces, run_time, source).items():
        # A dataset is an aggregate bounded by its dimensions; keeping it
        # for its two writes and its count avoids computing it three times.
        ds = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = ds.count()
            if n:  # an empty dataset writes no files
                write_json(ds, f"{out}/json/{name}")
                write_csv(ds, f"{out}/csv/{name}")
        finally:
            ds.unpersist()
        rows += [(name, "json", f"{out}/json/{name}", n), (name, "csv", f"{out}/csv/{name}", n)]
    return spark.createDataFrame(rows, "dataset string, format string, path string, rows bigint")
