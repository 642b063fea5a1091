"""Per-node traversal state, updated incrementally without rewriting unchanged nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import fits_broadcast
from chaintally.runtime import compact, materialize_with_count, union_all

MAX_LAYERS = 6

# Upper bound on the size of a node key: an asset and an address.
_KEY_BYTES = 80


class NodeStateStore:
    """Node state stored as delta layers and merged with SQL `aggregates`, which must be associative and commutative."""

    def __init__(self, keys: list[str], *aggregates: str) -> None:
        self._keys = keys
        self._aggregates = [F.expr(aggregate) for aggregate in aggregates]
        self._layers: list[tuple[DataFrame, int]] = []

    def add(self, deltas: DataFrame, n_rows: int) -> None:
        """Append materialized deltas. Compaction merges the newest layers, plus older ones only if comparably small."""
        self._layers.append((deltas, n_rows))
        if len(self._layers) > MAX_LAYERS:
            to_merge = [self._layers.pop(), self._layers.pop()]
            while self._layers and self._layers[-1][1] <= 4 * sum(
                size for _, size in to_merge
            ):
                to_merge.append(self._layers.pop())
            self._layers.append(
                materialize_with_count(
                    self.combined(union_all(df for df, _ in to_merge))
                )
            )

    def combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._aggregates)

    def of(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        """Return the state of `nodes`. Small key sets are broadcast, so other states are scanned but not shuffled."""
        node_keys = nodes.select(*self._keys)
        node_keys = (
            F.broadcast(node_keys) if fits_broadcast(n_nodes, _KEY_BYTES) else node_keys
        )
        return self.combined(self._changes().join(node_keys, self._keys, "left_semi"))

    def everything(self) -> DataFrame:
        return self.combined(self._changes())

    def _changes(self) -> DataFrame:
        return compact(
            union_all(df for df, _ in self._layers),
            sum(size for _, size in self._layers),
        )
