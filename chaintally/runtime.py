"""Helpers for materializing intermediate results that survive executor loss and for running actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chaintally import files

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
ROWS_PER_TASK = 100_000

# Ledger tables are mostly hex strings, which zstd halves in size and Spark's default codec barely compresses.
PARQUET_CODEC = "zstd"

# Options for new sessions that reduce planning time in jobs with many steps. They do not affect results.
SESSION_OPTIONS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_root: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scoped_root", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _scratch_root(spark: SparkSession) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, shared_folder(spark))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, deleted when the application or enclosing `scratch_scope` exits."""
    root = _scoped_root.get() or _scratch_root(spark)
    return f"{root.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this scope on exit. Long-running jobs need this to bound their disk usage."""
    root = files.TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_root.set(root)
    try:
        yield
    finally:
        _scoped_root.reset(token)
        root.remove()


@contextmanager
def shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action in this scope instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, using `read_session` if given or else their own session.

    This truncates the lineage like a checkpoint. The Parquet copy also allows column pruning
    downstream and gives the planner an actual size instead of an estimate.
    """
    spark = read_session or rows.sparkSession
    return _read_materialized(rows, scratch_folder(spark, "rows"), spark)


def _read_materialized(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, read_session: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the aggregate expressions in `metrics` in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        read_session,
    )
    return df, observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those that match `condition`."""
    df, metrics = materialize_with_metrics(rows, n=F.expr(f"count_if({condition})"))
    return df, metrics["n"]


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation, keeping at most two checkpoints on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, then delete the previous checkpoint, whose DataFrame can no longer be read."""
        path = scratch_folder(self._spark, "step")
        df = _read_materialized(rows, path, self._spark)
        if self._latest:
            files.remove(self._spark, self._latest)
        self._latest = path
        return df


def compact(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame based on its known row count, reducing task overhead in later, smaller steps."""
    return rows.coalesce(1 + n_rows // ROWS_PER_TASK)


def run_together(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
