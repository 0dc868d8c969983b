"""Command line: run one job over a folder of input tables.

    python -m tradelens ingest   --tables DIR --out DIR
    python -m tradelens refresh  --tables DIR --store DIR --out DIR [--staging DIR]
    python -m tradelens merge    --tables DIR --store DIR [--staging DIR]
    python -m tradelens publish  --store DIR  --tables DIR --out DIR
    python -m tradelens forecast --store DIR  --out DIR
    python -m tradelens stream   --landing DIR --store DIR --checkpoint DIR
    python -m tradelens show QUERY --tables DIR [--rows N]

``--store`` is a year-partitioned fact store (``merge`` creates it from
``DIR/fact_store.parquet`` when absent). The session comes from
``spark-submit`` settings; outside a cluster a local session is used.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tradelens.operators import merge
from tradelens.plans import jobs
from tradelens.plans.forecasting import ForecastRun, write_forecast_report
from tradelens.plans.ingest import Release, ingest_release_job
from tradelens.plans.publish import publish_datasets
from tradelens.plans.refresh import refresh_store
from tradelens.schema import FACT_COLUMNS
from tradelens.sources.store import create_store, merge_into_store, read_store
from tradelens.sources.tables import Tables, _exists
from tradelens.streaming.incremental import incremental_ingest


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.appName("tradelens").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tradelens")
    p.add_argument("job", choices=["ingest", "refresh", "merge", "publish", "forecast", "stream", "show"])
    p.add_argument("query", nargs="?")
    p.add_argument("--tables")
    p.add_argument("--store")
    p.add_argument("--out")
    p.add_argument("--staging")
    p.add_argument("--landing")
    p.add_argument("--checkpoint")
    p.add_argument("--rows", type=int, default=20)
    a = p.parse_args(argv)
    spark = _session()
    now = dt.datetime.now(dt.timezone.utc)
    if a.job == "ingest":
        t = Tables(spark, a.tables)
        print(ingest_release_job(Release(t.release_members, t.detail_lines, t.control_lines, t.country_lines), a.out))
    elif a.job == "refresh":
        t = Tables(spark, a.tables)
        release = Release(t.release_members, t.detail_lines, t.control_lines, t.country_lines)
        print(refresh_store(spark, release, a.store, a.out, a.staging or f"{a.store.rstrip('/')}_staging"))
    elif a.job == "merge":
        t = Tables(spark, a.tables)
        if not _exists(spark, a.store):
            create_store(t.fact_store, a.store)
        years = merge_into_store(spark, a.store, merge.scan_batches(t.staged_batches, t.legacy_batches),
                                 a.staging or f"{a.store.rstrip('/')}_staging")
        print({"rewritten_years": years})
    elif a.job == "publish":
        t = Tables(spark, a.tables)
        facts = read_store(spark, a.store).select(*FACT_COLUMNS)
        publish_datasets(facts, t.chapter_names, t.province_names, a.out, now).show(truncate=False)
    elif a.job == "forecast":
        print(write_forecast_report(ForecastRun(read_store(spark, a.store).select(*FACT_COLUMNS)), a.out, now))
    elif a.job == "stream":
        incremental_ingest(spark, a.landing, a.store, a.checkpoint).awaitTermination()
    else:
        getattr(jobs, a.query)(spark, a.tables).show(a.rows, truncate=False)


if __name__ == "__main__":
    main()
