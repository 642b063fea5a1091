"""Queries that compute activity, gas, address and token balance metrics over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.ledger import CollectedRecords, Ledger
from chaintally.operators import activity, enrich, flows, gas, holders, profiles, tokens
from chaintally.settings import DEFAULTS, Settings


def transaction_summaries(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per transaction with its token transfer totals."""
    return enrich.summarize_transfers(
        *Ledger.open(spark, data_dir, settings).both_sides
    )


def activity_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate transaction counts, volumes and fees by local hour, day and month."""
    return activity.rollup_activity(
        *Ledger.open(spark, data_dir, settings).both_sides, settings
    )


def daily_frequent_addresses(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each day's most frequent senders and receivers of transactions and of token transfers."""
    return activity.rank_daily_top_addresses(
        Ledger.open(spark, data_dir, settings).enriched, settings
    )


def daily_gas_fee_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare daily gas fees of transactions with and without token transfers."""
    return gas.compare_daily_fees(Ledger.open(spark, data_dir, settings).enriched)


def activity_spikes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag blocks whose transaction count exceeds twice the mean of the previous 100 blocks."""
    return activity.detect_spikes(Ledger.open(spark, data_dir, settings).transactions)


def sender_bursts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find bursts of transactions from one sender with gaps of at most a minute, a sign of automation."""
    return activity.detect_bursts(Ledger.open(spark, data_dir, settings).transactions)


def block_gas_prices(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a fee history with each block's exact gas price distribution."""
    return gas.compute_price_distribution(
        Ledger.open(spark, data_dir, settings).transactions
    )


def gas_overpayments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the transactions that paid over twice their block's median gas price, with the amount overpaid."""
    return gas.find_overpayments(Ledger.open(spark, data_dir, settings).transactions)


def receiver_gas_costs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all receivers by the gas spent on calling them, with the fees lost on failed transactions."""
    return gas.compute_receiver_costs(
        Ledger.open(spark, data_dir, settings).transactions_with("failed")
    )


def address_profiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one activity profile per address from transactions and token transfers."""
    ledger = Ledger.open(spark, data_dir, settings)
    return profiles.build_profiles(
        profiles.build_address_events(ledger.transactions, ledger.token_rows)
    )


def counterparty_flows(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the payment graph by aggregating ETH and token payment counts and amounts per sender-receiver pair."""
    return flows.aggregate_by_counterparty(Ledger.open(spark, data_dir, settings).flows)


def token_daily_positions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each address's daily token inflow, outflow and running net position."""
    return tokens.compute_daily_positions(
        Ledger.open(spark, data_dir, settings).token_rows
    )


def token_supply_changes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the token's daily mints and burns and the cumulative change in supply."""
    return tokens.compute_supply_changes(
        Ledger.open(spark, data_dir, settings).token_rows
    )


def daily_token_volumes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily transfers, burns, distinct senders and volume for each known token."""
    return tokens.compute_daily_volumes(
        CollectedRecords.open(spark, data_dir, settings).known_token_transfers(),
        settings,
    )


def sender_retention(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention for daily cohorts of new transaction senders and new token senders."""
    ledger = Ledger.open(spark, data_dir, settings)
    return activity.compute_retention(ledger.transactions, ledger.token_rows, settings)


def token_holder_concentration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the token's daily holder count and its concentration among the largest holders."""
    return holders.compute_concentration(
        token_daily_positions(spark, data_dir, settings=settings)
    )


def token_holding_times(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each address's holding time for spent tokens, and the amount and age of its remaining balance."""
    return holders.compute_holding_times(
        flows.token_flows(Ledger.open(spark, data_dir, settings).token_rows)
    )
