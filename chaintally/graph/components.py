"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.graph.contraction import resolve_final_groups, relabel_edges
from chaintally.graph.links import build_neighbour_pairs
from chaintally.runtime import materialize, materialize_with_count


def connected_components(flows: DataFrame) -> DataFrame:
    """Return each `address` in `flows` with its `component` (the smallest member address) and `component_size`.

    At each level, every node is labelled with the node that has the lowest hash among itself and its
    neighbours. The hash changes per level, so a constant fraction of nodes merges regardless of topology,
    and even a long path needs only a logarithmic number of levels.
    """
    edges, levels = materialize(build_neighbour_pairs(flows)), []
    while True:
        hash_structs = ", ".join(
            f"struct(xxhash64({endpoint}, {len(levels)}), {endpoint} as node)"
            for endpoint in edges.columns
        )
        labels = edges.groupBy(F.expr("from_address as node")).agg(
            F.expr(f"min(least({hash_structs})).node as label")
        )
        levels.append(materialize(labels))
        contracted = (
            relabel_edges(edges, levels[-1])
            .filter("from_address != to_address")
            .distinct()
        )
        edges, n_edges = materialize_with_count(contracted)
        if not n_edges:
            return resolve_final_groups(levels, "component")
