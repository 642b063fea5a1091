"""Apply a change stream to stored tables with exactly-once semantics.

Corrections can arrive arbitrarily late, so there are no watermarks. Lookups by hash use Spark's state
store, where a micro-batch's cost depends only on the keys it updates. The state also tracks where each key
has appeared in the stored tables, so corrections are routed only to those blocks or partitions.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chaintally.runtime import materialize_with_metrics, scratch_scope
from chaintally.sources.store import Store, Update

# State grows with history, so keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MIN_STATE_STORES = 8
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch of changes and the partitions they affect."""

    rows: DataFrame
    parts: list[int]

    def of(self, record_type: str) -> DataFrame:
        """Return the changes that `tag_changes` tagged with `record_type`."""
        return self.rows.filter(f"{record_type} is not null").selectExpr(
            f"{record_type}.*"
        )


def tag_changes(df: DataFrame, record_type: str, partition_id: Column) -> DataFrame:
    """Nest each row in a `record_type` struct and add its partition ID, so several record types can share a stream."""
    return df.select(partition_id.alias("part"), F.struct("*").alias(record_type))


def aggregate_and_route(
    events: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Compute stateful `aggregates` per key and emit each update once for every `home` seen for that key.

    `home` is the routing column of `events`: the block or partition that an event affects, or null.
    """
    state = events.groupBy(*keys).agg(*aggregates, F.collect_set("home").alias("homes"))
    return state.withColumn("home", F.explode("homes")).drop("homes")


def _state_options(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state options. More state stores than cores would only add commits to each batch."""
    n_stores = max(MIN_STATE_STORES, spark.sparkContext.defaultParallelism)
    options = _STATE_DEFAULTS | {"spark.sql.shuffle.partitions": str(n_stores)}
    return {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }


def start(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, every: str | None
) -> StreamingQuery:
    """Start `writer` with its checkpoint in `out_dir`. Trigger at interval `every` if given, else use `availableNow`.

    A query copies the session config at startup, so the original config can be restored immediately.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK:
        options = _state_options(spark)
        for key, value in options.items():
            spark.conf.set(key, value)
        try:
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{out_dir}/_checkpoint")
                .start()
            )
        finally:
            for key in options:
                spark.conf.unset(key)


def await_termination(query: StreamingQuery) -> None:
    """Block until `query` terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class MaintenanceStream:
    """A change stream built with `tag_changes`, and the function that converts each batch into store updates."""

    changes: DataFrame
    apply: Callable[[Store, Batch], list[Update]]

    def start(self, store: Store, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Updates commit atomically with the batch ID, so replays are idempotent."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(store.spark):
                # A replayed batch must still be computed to advance the state store. Read the materialized
                # copy in the store's session, because the streaming session has AQE disabled.
                batch_df, metrics = materialize_with_metrics(
                    batch_df, store.spark, parts=F.collect_set("part")
                )
                last_batch_id = store.progress.get("batch_id", -1)
                if batch_id < last_batch_id:
                    raise RuntimeError(
                        f"the checkpoint in {store.root} is older than the tables beside it"
                    )
                if batch_id > last_batch_id:
                    store.commit(
                        *self.apply(store, Batch(batch_df, sorted(metrics["parts"]))),
                        batch_id=batch_id,
                    )

        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            commit_batch
        )
        return start(store.spark, writer, store.root, every)

    def run(self, store: Store, every: str | None = None) -> Store:
        """Run the query until it terminates. If there has never been any input, create empty tables."""
        await_termination(self.start(store, every))
        if "batch_id" not in store.progress:
            store.commit(
                *self.apply(
                    store,
                    Batch(store.spark.createDataFrame([], self.changes.schema), []),
                )
            )
        return store
