"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance and housekeeping settings only; none of them affect results.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; ``config`` overrides them."""
    builder = SparkSession.builder.appName("tickerframe").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerframe-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints. Spark does this itself only if it is configured before startup."""
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet so reads of wide data can use column pruning and predicate pushdown."""
    path = new_output_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_total_heap_gb(spark: SparkSession) -> float:
    """Return the total heap size of all running executors in GiB, or the driver's heap size in local mode."""
    scala_sc = spark.sparkContext._jsc.sc()
    if scala_sc.isLocal():
        return spark._jvm.Runtime.getRuntime().maxMemory() / 2**30
    # Subtract one because the memory status also includes the driver.
    return (
        (scala_sc.getExecutorMemoryStatus().size() - 1)
        * scala_sc.executorMemory()
        / 2**10
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 16
) -> list[Any]:
    """Run independent Spark actions in a thread pool to use cores that a single job would leave idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
