"""Connected components for graphs of documents or lines, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.storage import MaterializedTable, Workspace

LABEL_BYTES = 48


def label_components(edges_df: DataFrame, workspace: Workspace) -> MaterializedTable:
    """Return one row per `node` of `edges_df(left, right)`, with a `label` that identifies its connected component.

    Both endpoints must be non-null longs, and self-loops are ignored. Each contraction level merges a node
    into the minimum of itself and its neighbours. Even levels order nodes by value, which contracts a star
    centred on its smallest node in one step. Odd levels order them by a per-level hash, which shrinks any graph
    by a constant fraction, so even a long path takes a logarithmic number of levels.
    """
    edges = workspace.store(edges_df.select("left", "right").filter("left != right"))
    labels_by_level = []
    while edges.n_rows or not labels_by_level:
        labels_by_level.append(
            workspace.store(
                _label_by_min_neighbour(edges.compact(), len(labels_by_level))
            )
        )
        edges = workspace.store(
            _contract_edges(edges.compact(), labels_by_level[-1].lookup(LABEL_BYTES))
        )
    labels = labels_by_level.pop()
    for level_labels in reversed(labels_by_level):
        final_labels_df = labels.lookup(LABEL_BYTES).selectExpr(
            "node as label", "label as final"
        )
        joined_df = level_labels.compact().join(final_labels_df, "label", "left")
        labels = workspace.store(
            joined_df.selectExpr("node", "coalesce(final, label) as label")
        )
    return labels


def _label_by_min_neighbour(edges_df: DataFrame, level: int) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        "explode(array(left, right)) as node", "array(left, right) as ends"
    )
    sort_key = F.xxhash64("end", F.lit(level)) if level % 2 else F.col("end")
    candidates_df = endpoints_df.select("node", F.explode("ends").alias("end"))
    return candidates_df.groupBy("node").agg(F.min_by("end", sort_key).alias("label"))


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges_df = edges_df.join(
            labels_df.selectExpr(f"node as {side}", f"label as {side}_label"), side
        )
    cross_label_edges_df = edges_df.filter("left_label != right_label")
    return cross_label_edges_df.selectExpr(
        "least(left_label, right_label) as left",
        "greatest(left_label, right_label) as right",
    ).distinct()
