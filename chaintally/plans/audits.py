"""Queries that check whether the collected history is complete and consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.ledger import CollectedRecords, Ledger
from chaintally.operators import audit, enrich
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.raw import FETCH_KEYS


def missing_block_ranges(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the block ranges that must be refetched because they are missing or malformed."""
    return audit.find_missing_ranges(
        CollectedRecords.open(spark, data_dir, settings).block_fetches
    )


def replaced_blocks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the blocks replaced by chain reorganizations and summarize the outcome of their transactions."""
    return audit.summarize_replaced_blocks(
        CollectedRecords.open(spark, data_dir, settings).block_fetches
    )


def orphan_transfers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the valid transfers excluded from all analyses because they have no matching valid transaction."""
    return enrich.find_orphan_transfers(
        *Ledger.open(spark, data_dir, settings).both_sides
    )


def collection_delays(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the collector's daily lag behind the chain, which indicates when a report can be considered final."""
    records = CollectedRecords.open(spark, data_dir, settings)
    fetches = {
        name: records.raw[name].dropDuplicates(key) for name, key in FETCH_KEYS.items()
    }
    return audit.compute_arrival_delays(records.headers, fetches, settings=settings)
