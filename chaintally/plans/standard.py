"""Standalone queries for the 18 standard analyses. Each reads the raw tables directly and writes nothing.

A transaction with m token transfers has m enriched rows, and these analyses count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.ledger import Ledger
from chaintally.operators import analyses
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.raw import RawFolder


def tx_count(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the enriched rows."""
    return analyses.count_rows(Ledger.open(spark, data_dir, settings).enriched)


def top_tx_by_value(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the transactions with the highest ETH value."""
    return analyses.top_tx_by_value(
        Ledger.open(spark, data_dir, settings).enriched, settings
    )


def duplicate_hashes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the most duplicated hashes, which mostly belong to transactions with many token transfers."""
    return analyses.duplicate_hashes(
        Ledger.open(spark, data_dir, settings).enriched, settings
    )


def activity_peaks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the one-second intervals, in local time, with the most enriched rows."""
    return analyses.activity_peaks(
        Ledger.open(spark, data_dir, settings).enriched, settings
    )


def top_tx_by_gas_fee(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the transactions that paid the highest gas fees."""
    return analyses.top_tx_by_gas_fee(
        Ledger.open(spark, data_dir, settings).enriched, settings
    )


def watchlist_senders(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the transactions that each watchlisted address sent."""
    watchlist = RawFolder(spark, data_dir, settings.file_format)["watchlist"]
    return analyses.watchlist_senders(
        Ledger.open(spark, data_dir, settings).enriched, watchlist
    )


def watchlist_receivers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the transactions that each watchlisted address received."""
    watchlist = RawFolder(spark, data_dir, settings.file_format)["watchlist"]
    return analyses.watchlist_receivers(
        Ledger.open(spark, data_dir, settings).enriched, watchlist
    )


def block_intervals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time between successive blocks, considering only blocks with a valid transaction."""
    intervals = analyses.compute_block_intervals(
        Ledger.open(spark, data_dir, settings).transactions, settings
    )
    return analyses.block_intervals(intervals)


def slow_blocks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the blocks with a long interval since the previous block, a sign of network issues."""
    intervals = analyses.compute_block_intervals(
        Ledger.open(spark, data_dir, settings).transactions, settings
    )
    return analyses.slow_blocks(intervals, settings)


def frequent_senders(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the addresses that send transactions most often."""
    return analyses.frequent_senders(
        Ledger.open(spark, data_dir, settings).enriched, settings
    )


def frequent_receivers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the addresses that receive transactions most often."""
    return analyses.frequent_receivers(
        Ledger.open(spark, data_dir, settings).enriched, settings
    )


def token_rows(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the enriched rows with a token transfer, which are the input to the token analyses."""
    return Ledger.open(spark, data_dir, settings).token_rows


def non_token_rows(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the transactions with no transfer of the token."""
    return Ledger.open(spark, data_dir, settings).non_token_rows


def token_count(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the token's transfers that belong to a valid transaction."""
    return analyses.count_rows(Ledger.open(spark, data_dir, settings).token_rows)


def token_top_by_value(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the largest token transfers."""
    return analyses.token_top_by_value(
        Ledger.open(spark, data_dir, settings).token_rows, settings
    )


def token_activity_peaks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the one-second intervals, in local time, with the most token transfers."""
    return analyses.activity_peaks(
        Ledger.open(spark, data_dir, settings).token_rows, settings
    )


def token_frequent_senders(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the addresses that send the token most often."""
    return analyses.token_frequent_senders(
        Ledger.open(spark, data_dir, settings).token_rows, settings
    )


def token_frequent_receivers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the addresses that receive the token most often."""
    return analyses.token_frequent_receivers(
        Ledger.open(spark, data_dir, settings).token_rows, settings
    )


def gas_fee_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the gas fees of transactions with and without token transfers."""
    return analyses.gas_fee_comparison(Ledger.open(spark, data_dir, settings).enriched)


def token_burns(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the transfers that burn the token by sending it to the zero address."""
    return analyses.token_burns(Ledger.open(spark, data_dir, settings).token_rows)
