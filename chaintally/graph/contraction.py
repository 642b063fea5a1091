"""Multilevel graph contraction: merge nodes level by level and resolve each address's final group.

A level is a DataFrame that maps each `node` to the `label` of the node it is merged into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import allow_skew_split
from chaintally.runtime import materialize


def relabel_edges(edges: DataFrame, level: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels. Parallel edges and self-loops are retained."""
    for endpoint in ("from_address", "to_address"):
        labels = level.selectExpr(f"node as {endpoint}", "label")
        edges = (
            edges.join(labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def resolve_final_groups(levels: list[DataFrame], group_col: str) -> DataFrame:
    """Return each first-level `address` with its group's smallest address (`group_col`) and `<group_col>_size`.

    Levels are composed from the last (smallest) to the first, so only one of those joins involves all addresses.
    """
    labels = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        final_labels = labels.selectExpr("node as label", "label as final")
        labels = level.join(final_labels, "label", "left").selectExpr(
            "node", "coalesce(final, label) as label"
        )
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    return labels.join(allow_skew_split(groups), "label").selectExpr(
        "node as address", group_col, f"{group_col}_size"
    )
