"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chaintally.ledger import Ledger
from chaintally.settings import DEFAULTS, Settings
from chaintally.sketches import active, frequent, quantiles, similar
from chaintally.sources.store import Store, Table


def approx_active_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate daily and trailing 30-day active address counts.

    The daily sketches are stored as `daily_address_sketches`; use `sketches.active.estimate_active_between` to query
    them for any other date range. A run on a block range fully rebuilds each overlapping partition of
    `live_part_blocks` blocks, leaves the others unchanged, and returns estimates for all stored days.
    """
    store = Store(spark, out_dir)
    table = Table("daily_address_sketches", "first_block", settings.part_blocks)
    settings = replace(
        settings, blocks=settings.blocks.widened(settings.live_part_blocks)
    )
    sketches = active.build_daily_sketches(
        Ledger.open(spark, data_dir, settings).transactions, settings
    )
    store.commit(store.replace_blocks(table, sketches, settings.blocks))
    return active.estimate_trailing_active(store.read(table.name))


def approx_gas_fee_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate gas fee quantiles for transactions with and without token transfers."""
    return quantiles.estimate_fee_quantiles(
        Ledger.open(spark, data_dir, settings).enriched
    )


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the senders and receivers with 0.5% or more of all transactions, without counting every address."""
    return frequent.find_frequent_addresses(
        Ledger.open(spark, data_dir, settings).transactions
    )


def approx_similar_senders(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of senders with nearly identical receiver sets, which suggests that one operator controls both."""
    return similar.find_similar_senders(
        Ledger.open(spark, data_dir, settings).transactions
    )
