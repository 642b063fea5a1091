"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql
from chaintally.graph.links import EdgeIndex
from chaintally.operators.numbering import AddressIndex
from chaintally.runtime import IterationCheckpointer, materialize


def page_rank(
    flows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank `score` of each `address` after `iterations` steps, weighting edges by flow count.

    A score is the sum of incoming contributions plus a uniform base score. Scores sum to 1, so the base,
    which includes the rank of dangling nodes, is derived from the total contribution. A zero-weight self-loop
    on each address keeps it in every iteration's output. Iterations shuffle and store numeric IDs instead
    of address strings.
    """
    address_index = AddressIndex(
        materialize(
            flows.groupBy("from_address", "to_address").agg(
                F.count("*").alias("weight")
            )
        )
    )
    with_self_loops_sql = explode_variants_sql(
        {
            "from_address": "from_address",
            "to_address": "to_address",
            "weight": "weight",
        },
        {"from_address": "from_address", "to_address": "from_address", "weight": "0L"},
        {"from_address": "to_address", "to_address": "to_address", "weight": "0L"},
    )
    grouped_edges = (
        address_index.edges()
        .selectExpr(with_self_loops_sql)
        .groupBy("from_address", "to_address")
    )
    weights = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
    out_weights = materialize(
        weights.groupBy("from_address").agg(F.sum("weight").alias("sent"))
    )
    n_addresses = address_index.size
    transitions = weights.join(out_weights, "from_address").selectExpr(
        "from_address",
        "to_address",
        f"{damping}d * weight / greatest(sent, 1) as share",
    )

    def add_base_score(contributions: DataFrame, total: float) -> DataFrame:
        return contributions.selectExpr(
            "from_address", f"passed + {(1 - total) / max(n_addresses, 1)!r}d as score"
        )

    scores = add_base_score(out_weights.selectExpr("from_address", "0d as passed"), 0.0)
    checkpointer = IterationCheckpointer(flows.sparkSession)
    with EdgeIndex(materialize(transitions), ["from_address"]) as edge_index:
        for _ in range(iterations if n_addresses else 0):
            by_receiver = edge_index.leaving(scores, n_addresses).groupBy(
                F.expr("to_address as from_address")
            )
            incoming, observation = (
                by_receiver.agg(F.expr("sum(score * share) as passed")),
                Observation(),
            )
            contributions = checkpointer.advance(
                incoming.observe(observation, F.expr("sum(passed) as total"))
            )
            scores = add_base_score(contributions, observation.get["total"])
    return address_index.named(
        scores.withColumnRenamed("from_address", "address"), "address"
    )
