"""Spark session setup and shared storage for checkpoints and intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_intermediate_paths: ContextVar[list[str]] = ContextVar("made_steps")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept your own session."""
    builder = SparkSession.builder.appName("twinfold")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if unset.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="twinfold-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{ensure_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, tracked for cleanup by any active ``steps_released``."""
    path = scratch_dir(spark, "step")
    _intermediate_paths.get([]).append(path)
    return path


class IntermediateTables:
    """Context manager that tracks the intermediate tables this thread writes, for later cleanup."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> IntermediateTables:
        self._token = _intermediate_paths.set(self._folders)
        return self

    def __exit__(self, *_: object) -> None:
        _intermediate_paths.reset(self._token)
        _intermediate_paths.get([]).extend(self._folders)

    def release(self) -> None:
        """Delete only the tracked tables. They must not be read afterwards."""
        for table_dir in self._folders:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(table_dir)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


@contextmanager
def steps_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables that this thread wrote within the block."""
    with IntermediateTables(spark) as tables:
        try:
            yield
        finally:
            tables.release()


def materialize(rows: DataFrame, as_table: bool = False) -> DataFrame:
    """Compute ``rows`` once and save the result to the shared directory, so it survives executor loss.

    Checkpointing is faster, but it preserves Catalyst's size estimate, which multiplies with every
    join. In iterative joins the estimate's digit count grows exponentially until query planning
    stalls. Such loops should set ``as_table``, which writes Parquet and reads it back with
    accurate size statistics.
    """
    spark = rows.sparkSession
    if not as_table:
        ensure_shared_dir(spark)
        # toDF assigns new expression IDs, so the result can be joined to its source unambiguously.
        return rows.checkpoint().toDF(*rows.columns)
    path = new_intermediate_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, as_table: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), as_table),
        observation.get,
    )


def materialize_with_count(
    rows: DataFrame, as_table: bool = False
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(
        rows, as_table, n_rows=F.expr("count(*)")
    )
    return materialized, metrics["n_rows"]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files on completion instead of at garbage collection.

    Use this for actions that materialize their result, since those files are never read again.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, one thread per item, and wait for all."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
