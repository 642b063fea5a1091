"""Reachability from watchlisted addresses: minimum hop counts and earliest arrival times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chaintally.graph.links import EdgeIndex, pruning_intervals
from chaintally.graph.states import NodeStateStore
from chaintally.operators.joins import allow_skew_split
from chaintally.operators.watchlist import filter_listed, filter_unlisted
from chaintally.runtime import compact, materialize_with_count


@dataclass(frozen=True)
class _MinLabelSearch:
    """Propagates the minimum `label` to each node. `keys` identify a node, with its address in `from_address`.

    `offer` is a SQL expression for the candidate label sent along an edge, given the sender's `label`; null for none.
    `still_useful` is a SQL predicate for whether an edge could still improve its receiver's `label`.
    """

    keys: list[str]
    offer: str
    still_useful: str

    def run(self, edges: DataFrame, n_edges: int, seeds: DataFrame) -> DataFrame:
        """Propagate labels from the frontier of newly improved nodes until it is empty, with no depth limit.

        Each iteration writes only its candidate and improved labels. Edges that can no longer improve a label
        are pruned periodically, so a long tail of small iterations runs on a reduced graph.
        """
        labels = NodeStateStore(self.keys, "min(label) as label")
        frontier, n_improved = materialize_with_count(seeds)
        labels.add(frontier, n_improved)
        for n_steps in pruning_intervals():
            with EdgeIndex(compact(edges, n_edges), self.keys) as edge_index:
                for _ in range(n_steps):
                    candidates, n_candidates = materialize_with_count(
                        labels.combined(self._offers(edge_index, frontier, n_improved))
                    )
                    current = labels.of(candidates, n_candidates).withColumnRenamed(
                        "label", "known"
                    )
                    improved = (
                        compact(candidates, n_candidates)
                        .join(current, self.keys, "left")
                        .filter("nvl(label < known, true)")
                    )
                    frontier, n_improved = materialize_with_count(
                        improved.drop("known")
                    )
                    if not n_improved:
                        return labels.everything()
                    labels.add(frontier, n_improved)
            edges, n_edges = materialize_with_count(
                self._useful(edges, labels.everything())
            )

    def _offers(
        self, edge_index: EdgeIndex, frontier: DataFrame, n_nodes: int
    ) -> DataFrame:
        receiver_keys = [
            "to_address as from_address" if key == "from_address" else key
            for key in self.keys
        ]
        candidates = edge_index.leaving(frontier, n_nodes).selectExpr(
            *receiver_keys, f"{self.offer} as label"
        )
        return candidates.filter("label is not null")

    def _useful(self, edges: DataFrame, labels: DataFrame) -> DataFrame:
        receiver_labels = allow_skew_split(labels).withColumnRenamed(
            "from_address", "to_address"
        )
        labelled_edges = edges.join(
            receiver_labels, receiver_labels.columns[:-1], "left"
        )
        return labelled_edges.filter(f"label is null or {self.still_useful}").select(
            *edges.columns
        )


def hops_from_watchlist(flows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each reachable address with its nearest watchlisted source and the minimum hop count from it."""
    edges, n_edges = materialize_with_count(
        flows.select("from_address", "to_address").distinct()
    )
    endpoints = edges.selectExpr(
        "explode(array(from_address, to_address)) as from_address"
    )
    sources = filter_listed(endpoints, "from_address", watchlist).distinct()
    seeds = sources.selectExpr(
        "from_address", "struct(0 as hops, from_address as nearest_source) as label"
    )
    search = _MinLabelSearch(
        ["from_address"],
        "struct(label.hops + 1 as hops, label.nearest_source)",
        still_useful="false",
    )
    return search.run(edges, n_edges, seeds).selectExpr(
        "from_address as address", "label.*"
    )


def earliest_arrivals(flows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the earliest time funds from the watchlist can reach each unlisted address.

    Timestamps must strictly increase along a path. Flows into watchlisted addresses are excluded because
    those addresses are already sources of the search.
    """
    payments = filter_unlisted(
        flows.select("asset", "from_address", "to_address", "time"),
        "to_address",
        watchlist,
    )
    edges, n_edges = materialize_with_count(payments.distinct())
    search = _MinLabelSearch(
        ["asset", "from_address"],
        offer="if(time > label.first_reached, struct(time as first_reached, from_address as via_address), null)",
        still_useful="(time, from_address) < (label.first_reached, label.via_address)",
    )
    sources = filter_listed(
        edges.select(*search.keys), "from_address", watchlist
    ).distinct()
    seeds = sources.selectExpr(
        "*", "struct(-1L as first_reached, from_address as via_address) as label"
    )
    reached = search.run(edges, n_edges, seeds).selectExpr(
        "asset", "from_address as address", "label.*"
    )
    return reached.filter("first_reached >= 0")
