"""Session helpers: a sensible local session, the shared work folder and
size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (chapters, provinces, products, country lookups, archive
# members) stay far below this; anything larger is joined by a shuffle.
SMALL_TABLE_BYTES = 8 * 1024 * 1024


def local_session(cores: int = 8, app: str = "tradelens") -> SparkSession:
    """A local session tuned for tests and single-machine runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and job outputs.

    This is the cluster's ``spark.checkpoint.dir``. Only a local-mode session,
    where every task runs on this machine, gets a fresh private folder when
    the setting is absent; a cluster without it has no shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelens-"))
        return sc.getCheckpointDir().rstrip("/")
    return None


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    base = shared_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that persist results need a "
            "shared folder that every executor can reach"
        )
    return f"{base}/tradelens/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", compression: str = "snappy", rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it
    back, so later stages neither recompute it nor depend on lost executors.
    Unlike ``DataFrame.checkpoint`` this computes the plan a single time and
    keeps the data columnar.

    ``rows_at_once`` is for rows of megabytes. Parquet looks at the size of what
    it holds in memory only after a hundred rows; with this limit it writes and
    reads no more than so many together."""
    path = work_dir(df.sparkSession, name)
    writer = df.write
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once).option("parquet.page.row.count.limit", rows_at_once)
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of literal rows, planned as a local relation. Unlike
    a DataFrame made from a Python list it carries size statistics, so joins
    with it plan as broadcasts; one SQL statement keeps it cheap to build."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    names = [f"c{i}" for i in range(len(fields))]
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    columns = ", ".join(f"CAST({c} AS {t}) AS {n}" for c, (n, t) in zip(names, fields))
    return spark.sql(f"SELECT {columns} FROM VALUES {values} AS t({', '.join(names)})")


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes and the plan),
    or None where the session does not expose plan statistics."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except AttributeError:
        return None


def small(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Broadcast ``df`` only when the optimizer's size estimate is at most
    ``max_bytes``; otherwise leave the join to a shuffle. The check reads plan
    statistics, so it launches no job."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df
