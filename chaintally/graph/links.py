"""Edge lists that are materialized once and reused across traversal iterations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import count
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.joins import fits_broadcast
from chaintally.runtime import materialize

SHARD_EDGES = 1_000_000
FIRST_PRUNING_STEP = 4

# Upper bound on the size of a sender row: an asset, two addresses and a few numbers.
_SENDER_BYTES = 160


def pruning_intervals() -> Iterator[int]:
    """Generate the number of iterations between edge pruning passes, doubling indefinitely."""
    return (FIRST_PRUNING_STEP << exponent for exponent in count())


def build_neighbour_pairs(flows: DataFrame) -> DataFrame:
    """Return each distinct pair of addresses connected by a flow, once in each direction."""
    bidirectional_sql = explode_variants_sql(
        {"from_address": "from_address", "to_address": "to_address"},
        {"from_address": "to_address", "to_address": "from_address"},
    )
    return flows.selectExpr(bidirectional_sql).distinct()


class EdgeIndex:
    """Materialized edges with a `to_address` destination, looked up by the join `keys`. Use as a context manager.

    Avoids shuffling the edges on each iteration. Small sender sets are broadcast. For large ones, the edges are
    repartitioned once and persisted, with high-degree nodes salted into shards of about `SHARD_EDGES` edges.
    """

    def __init__(self, edges: DataFrame, keys: list[str]) -> None:
        self.edges = edges
        self.keys = keys

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if "_sharded" in vars(self):
            self._sharded.unpersist()

    def leaving(self, senders: DataFrame, n_senders: int) -> DataFrame:
        """Join `senders` to their outgoing edges. `n_senders` is an upper bound on the sender row count."""
        if fits_broadcast(n_senders, _SENDER_BYTES):
            return self.edges.join(F.broadcast(senders), self.keys)
        shard_ids = F.expr("explode(sequence(0L, coalesce(n_shards, 1) - 1))")
        salted_senders = (
            senders.join(self._hubs, self.keys, "left")
            .withColumn("shard", shard_ids)
            .drop("n_shards")
        )
        return self._sharded.join(salted_senders, [*self.keys, "shard"]).drop("shard")

    @cached_property
    def _hubs(self) -> DataFrame:
        shard_counts = self.edges.groupBy(*self.keys).agg(
            F.ceil(F.count("*") / SHARD_EDGES).alias("n_shards")
        )
        return materialize(shard_counts.filter("n_shards > 1"))

    @cached_property
    def _sharded(self) -> DataFrame:
        shard_id = F.expr("pmod(xxhash64(struct(*)), coalesce(n_shards, 1))")
        salted_edges = (
            self.edges.join(self._hubs, self.keys, "left")
            .withColumn("shard", shard_id)
            .drop("n_shards")
        )
        partitioned_edges = salted_edges.repartition(
            *self.keys, "shard"
        ).sortWithinPartitions(*self.keys, "shard")
        return partitioned_edges.persist(StorageLevel.MEMORY_AND_DISK)
