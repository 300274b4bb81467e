"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference tables (catalogs, rules, notes, endpoints) are configuration: a few
# hundred rows at most. Above this bound they are joined without a broadcast
# hint and adaptive execution picks the join strategy from runtime sizes.
BROADCAST_ROW_LIMIT = 100_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints below it, so every executor
    can read them back after a failure. Only when the session names none (a
    local session) is a private folder created and registered; on a cluster
    each executor would write to its own disk, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="statpanel-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def small_table(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``limit`` rows, else return it as is.

    The count runs on a reference table of a few rows, so it is cheap; beyond
    the limit the join falls back to a shuffle join chosen by the planner.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def collect_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list:
    """Collect a configuration table whose size is bounded, failing beyond it."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"configuration table exceeds {limit} rows")
    return rows


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read.

    Resolving a file source lists the path at once and raises
    ``PATH_NOT_FOUND`` when it is absent; no rows are read.
    """
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of few, large splits over every core before heavy row work.

    Decoding response bodies costs far more CPU than reading them. A landed
    table of one or two large files yields one or two splits, which would
    leave all but one core idle; such input is spread round-robin. Input
    that already has at least as many splits as cores (any large table) is
    returned unchanged, so no shuffle is added at scale.

    Call it on a scan (with filters), before any join or aggregation, so
    counting the splits plans no exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
