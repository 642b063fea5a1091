"""Compute the k-core: the maximal subgraph in which every address has at least k neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintally.graph.links import EdgeIndex, build_neighbour_pairs, pruning_intervals
from chaintally.graph.states import NodeStateStore
from chaintally.operators.joins import allow_skew_split
from chaintally.runtime import compact, materialize_with_count

_DEGREE_DECREMENT_EXPRS = (
    "to_address as from_address",
    "-1L as core_degree",
    "0L as degree",
)


def k_core(flows: DataFrame, k: int = 3) -> DataFrame:
    """Return the addresses in the k-core with their degree in the core and in the full graph.

    Addresses with degree below `k` are removed iteratively until none remain. Each iteration writes only degree
    deltas for the neighbours of newly removed addresses. Edges to removed addresses are pruned periodically.
    """
    edges, n_edges = materialize_with_count(build_neighbour_pairs(flows))
    degrees = NodeStateStore(
        ["from_address"], "sum(core_degree) as core_degree", "sum(degree) as degree"
    )
    endpoints = edges.selectExpr("from_address", "1L as core_degree", "1L as degree")
    degrees.add(*materialize_with_count(degrees.combined(endpoints)))
    removed, n_removed = materialize_with_count(
        degrees.everything().filter(f"degree < {k}").select("from_address")
    )
    for n_steps in pruning_intervals():
        with EdgeIndex(compact(edges, n_edges), ["from_address"]) as edge_index:
            for _ in range(n_steps):
                if not n_removed:
                    return _get_core_members(degrees, k).withColumnRenamed(
                        "from_address", "address"
                    )
                decrements = edge_index.leaving(removed, n_removed).selectExpr(
                    *_DEGREE_DECREMENT_EXPRS
                )
                deltas, n_deltas = materialize_with_count(degrees.combined(decrements))
                removed_edge_counts = compact(deltas, n_deltas).selectExpr(
                    "from_address", "-core_degree as lost"
                )
                candidates = degrees.of(deltas, n_deltas).join(
                    removed_edge_counts, "from_address"
                )
                candidates = candidates.filter(
                    f"core_degree >= {k} and core_degree - lost < {k}"
                )
                removed, n_removed = materialize_with_count(
                    candidates.select("from_address")
                )
                degrees.add(deltas, n_deltas)
        members = allow_skew_split(
            _get_core_members(degrees, k).selectExpr("from_address as to_address")
        )
        edges, n_edges = materialize_with_count(
            edges.join(members, "to_address", "left_semi")
        )


def _get_core_members(degrees: NodeStateStore, k: int) -> DataFrame:
    return degrees.everything().filter(f"core_degree >= {k}")
