"""Queries that analyze the structure of the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.graph import communities, components, core, rank
from chaintally.ledger import Ledger
from chaintally.operators import flows
from chaintally.settings import DEFAULTS, Settings


def token_address_components(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the connected components of the token transfer graph."""
    return components.connected_components(
        flows.token_flows(Ledger.open(spark, data_dir, settings).token_rows)
    )


def address_rank(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each address's PageRank, with edges weighted by payment count."""
    return rank.page_rank(Ledger.open(spark, data_dir, settings).flows)


def address_core(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the k-core of the payment graph, which excludes one-off and relay addresses."""
    return core.k_core(Ledger.open(spark, data_dir, settings).flows)


def address_communities(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect address communities in the payment graph by modularity optimization."""
    return communities.modularity_communities(
        Ledger.open(spark, data_dir, settings).flows
    )
