"""Queries that detect money laundering and wash trading, and trace funds from watchlisted mixers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.graph import reach
from chaintally.ledger import Ledger
from chaintally.operators import deposits, flows, patterns, screening
from chaintally.runtime import materialize
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.raw import RawFolder
from chaintally.sources.store import PartitionWrite, Store, Table


def token_pass_throughs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find token transfers that forward 95% or more of what their sender received in the last ten minutes."""
    return patterns.detect_pass_throughs(
        flows.token_flows(Ledger.open(spark, data_dir, settings).token_rows)
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find transfer cycles that return tokens to their sender within an hour, a sign of wash trading."""
    return patterns.detect_round_trips(
        flows.token_flows(Ledger.open(spark, data_dir, settings).token_rows)
    )


def watchlist_exposure(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much of each address's volume was sent directly to or received from watchlisted mixers."""
    watchlist = RawFolder(spark, data_dir, settings.file_format)["watchlist"]
    return screening.compute_exposure(
        Ledger.open(spark, data_dir, settings).flows, watchlist
    )


def mixer_payout_candidates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each payout from a watchlisted mixer to addresses that deposited the same amount in the past day."""
    watchlist = RawFolder(spark, data_dir, settings.file_format)["watchlist"]
    return screening.find_payout_candidates(
        Ledger.open(spark, data_dir, settings).flows, watchlist
    )


def watchlist_taint_shares(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute a share of each address's inflow to watchlisted mixers, through up to five intermediaries."""
    watchlist = RawFolder(spark, data_dir, settings.file_format)["watchlist"]
    return screening.compute_taint_shares(
        Ledger.open(spark, data_dir, settings).flows, watchlist
    )


def watchlist_hops(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each address's hop count from the nearest watchlisted mixer in the payment graph."""
    watchlist = RawFolder(spark, data_dir, settings.file_format)["watchlist"]
    return reach.hops_from_watchlist(
        Ledger.open(spark, data_dir, settings).flows, watchlist
    )


def watchlist_fund_trace(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace funds from watchlisted mixers forward in time to find reachable addresses and earliest arrivals."""
    watchlist = RawFolder(spark, data_dir, settings.file_format)["watchlist"]
    return reach.earliest_arrivals(
        Ledger.open(spark, data_dir, settings).flows, watchlist
    )


def deposit_address_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster senders that share exchange deposit addresses, and write those addresses to `deposit_addresses`."""
    ledger = Ledger.open(spark, data_dir, settings)
    deposit_counts = materialize(
        deposits.count_deposits(ledger.flows, ledger.records.raw["exchange_wallets"])
    )
    senders, addresses = deposits.resolve_deposit_owners(deposit_counts)
    Store(spark, out_dir).commit(PartitionWrite(Table("deposit_addresses"), addresses))
    return senders
