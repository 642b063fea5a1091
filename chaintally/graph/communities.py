"""Community detection by greedy modularity optimization with parallel merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.graph.contraction import resolve_final_groups, relabel_edges
from chaintally.operators.joins import lookup
from chaintally.operators.numbering import AddressIndex
from chaintally.runtime import (
    compact,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Upper bound on the size of the lookup row joined to each edge endpoint: two numbers and a flag.
_ENDPOINT_BYTES = 48


def modularity_communities(flows: DataFrame) -> DataFrame:
    """Return each `address` with its `degree`, `community` (the smallest member address) and `community_size`.

    Each address starts in its own community. At each level, a hash splits communities into merge sources and
    targets, each source merges into the adjacent target with the highest modularity gain, and the graph is
    contracted. Communities are therefore connected and the result is deterministic. The algorithm stops only
    when no merge of two communities increases modularity.

    Each pair of adjacent community IDs has one edge. Intra-community edges count only toward the community's volume.
    """
    address_index = AddressIndex(materialize(_to_undirected(flows).distinct()))
    edges, n_edges = materialize_with_count(
        address_index.edges().selectExpr("*", "1L as weight")
    )
    endpoints = edges.selectExpr(
        "explode(array_distinct(array(from_address, to_address))) as node"
    )
    degrees = (
        endpoints.groupBy("node")
        .agg(F.count("*").alias("volume"))
        .selectExpr("*", "node as address")
    )
    addresses, metrics = materialize_with_metrics(
        address_index.named(degrees, "address"), total=F.expr("nvl(sum(volume), 1)")
    )
    levels = []
    nodes = addresses
    n_nodes = address_index.size
    while True:
        edges = compact(edges, n_edges)
        nodes = compact(nodes, n_nodes)
        merges = _find_best_merges(
            edges, nodes, n_nodes, metrics["total"], seed=len(levels)
        )
        level, n_mergeable = materialize_with_count(merges, "is_open")
        levels.append(level)
        if not n_mergeable:
            break
        labels = lookup(level, n_nodes, _ENDPOINT_BYTES)
        inter_community_edges = _to_undirected(
            relabel_edges(edges, labels), "weight"
        ).filter("from_address != to_address")
        grouped_edges = inter_community_edges.groupBy("from_address", "to_address")
        edges, n_edges = materialize_with_count(
            grouped_edges.agg(F.expr("sum(weight) as weight"))
        )
        members = nodes.join(labels, "node").groupBy(F.col("label").alias("node"))
        nodes, n_nodes = materialize_with_count(
            members.agg(
                F.expr("sum(volume) as volume"),
                F.expr("max(if(node = label, address, null)) as address"),
            )
        )
    groups = resolve_final_groups(levels, "community")
    communities = address_index.named(
        groups.withColumnRenamed("address", "node"), "community"
    )
    return addresses.join(communities, "node").selectExpr(
        "address", "volume as degree", "community", "community_size"
    )


def _to_undirected(edges: DataFrame, *extra_columns: str) -> DataFrame:
    endpoints = "from_address, to_address"
    return edges.selectExpr(
        f"least({endpoints}) as from_address",
        f"greatest({endpoints}) as to_address",
        *extra_columns,
    )


def _find_best_merges(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, total_volume: int, seed: int
) -> DataFrame:
    """Assign each community its `label` for one level. `is_open` flags one endpoint of each edge with positive gain.

    Each row of `nodes` has a `volume` (the sum of its members' degrees) and the `address` matching its node ID.
    """
    node_attrs = lookup(
        nodes.selectExpr("node", "volume", f"xxhash64(address, {seed}) < 0"),
        n_nodes,
        _ENDPOINT_BYTES,
    )
    for prefix in ("from", "to"):
        edges = edges.join(
            node_attrs.toDF(f"{prefix}_address", f"{prefix}_volume", f"{prefix}_moves"),
            f"{prefix}_address",
        )
    candidates = edges.filter("from_address != to_address").selectExpr(
        "if(from_moves, from_address, to_address) as node",
        "if(from_moves, to_address, from_address) as peer",
        f"2 * (weight - double(from_volume) * to_volume / {total_volume}) / {total_volume} as gain",
        "from_moves != to_moves as may_join",
    )
    best_merges = (
        candidates.filter("gain > 0")
        .groupBy("node")
        .agg(F.expr("max(if(may_join, struct(gain, peer), null)) as choice"))
    )
    assignments = nodes.select("node").join(
        best_merges.withColumn("is_open", F.lit(True)), "node", "left"
    )
    return assignments.selectExpr(
        "node", "coalesce(choice.peer, node) as label", "is_open"
    )
