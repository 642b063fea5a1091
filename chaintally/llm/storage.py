"""Materialize intermediate tables, with row counts, to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chaintally.files import TemporaryFolder
from chaintally.operators.joins import fits_broadcast
from chaintally.runtime import run_together, scratch_folder, shared_folder

ROWS_PER_TASK = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    n_rows: int

    def compact(self) -> DataFrame:
        """Coalesce to a partition count derived from the row count. Intended for narrow rows."""
        return self.rows.coalesce(partition_count(self.n_rows, ROWS_PER_TASK))

    def lookup(self, row_bytes: int) -> DataFrame:
        """Return the DataFrame for use in a join, with a broadcast hint if its estimated size is small enough."""
        return (
            F.broadcast(self.rows)
            if fits_broadcast(self.n_rows, row_bytes)
            else self.rows
        )


def partition_count(
    total_size: int, partition_size: int, min_partitions: int = 1
) -> int:
    return max(min_partitions, math.ceil(total_size / partition_size))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a job's shuffle files when it ends. They are not read once the result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write(df: DataFrame, path: str, codec: str | None = None) -> MaterializedTable:
    spark = df.sparkSession
    observation = Observation()
    with _shuffle_cleanup(spark):
        df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            path, compression=codec
        )
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path), observation.get["n_rows"]
    )


def materialize(df: DataFrame) -> MaterializedTable:
    """Materialize `df` for the lifetime of the application. Use for tables that a returned DataFrame depends on."""
    return _write(df, scratch_folder(df.sparkSession, "corpus"))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], MaterializedTable]
) -> list[MaterializedTable]:
    """Run independent steps concurrently to use cores left idle by small jobs and straggler tasks."""
    # The config is session-wide. Set it around all steps so the first to finish does not reset it for the others.
    with _shuffle_cleanup(spark):
        return run_together(spark, steps)


class Workspace:
    """Context manager for temporary tables. Creates their directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, codec: str | None = None) -> None:
        self._folder = TemporaryFolder(spark, shared_folder(spark))
        self._codec = codec

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> MaterializedTable:
        return _write(df, f"{self._folder.path}/{uuid.uuid4().hex}", self._codec)
