"""Encode addresses as integer IDs for algorithms that repeatedly shuffle and materialize the same edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import lookup
from chaintally.runtime import materialize_with_count

# Upper bound on the size of an index entry: an asset, an address and an ID.
_ENTRY_BYTES = 96


class AddressIndex:
    """Map each address in the materialized `edges` to an ID, `number`. IDs follow address order but may have gaps.

    If `scope` columns such as the asset are given, an address gets a separate ID for each combination of values.
    """

    def __init__(self, edges: DataFrame, *scope: str) -> None:
        self._edges, self._scope = edges, scope
        vertices = edges.selectExpr(
            *scope, "explode(array(from_address, to_address)) as address"
        ).distinct()
        indexed = vertices.orderBy(*vertices.columns).withColumn(
            "number", F.monotonically_increasing_id()
        )
        materialized, self.size = materialize_with_count(indexed)
        self._entries = lookup(materialized, self.size, _ENTRY_BYTES)

    def edges(self) -> DataFrame:
        """Return the edges with `from_address` and `to_address` encoded as IDs and the scope columns dropped."""
        edges = self._edges
        for endpoint in ("from_address", "to_address"):
            edges = edges.join(
                self._entries.withColumnRenamed("address", endpoint),
                [*self._scope, endpoint],
            )
            edges = edges.drop(endpoint).withColumnRenamed("number", endpoint)
        return edges.drop(*self._scope)

    def named(self, df: DataFrame, column: str) -> DataFrame:
        """Decode the IDs in `column` back to addresses and prepend the scope columns."""
        entries = self._entries.withColumnRenamed("address", column)
        return (
            df.withColumnRenamed(column, "number")
            .join(entries, "number")
            .select(*self._scope, *df.columns)
        )
