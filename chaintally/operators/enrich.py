"""Join transactions to their token transfers.

Transfers can be arbitrarily skewed toward one transaction, and adaptive query execution cannot split a hot key on
the right side of a left join. Transfers are therefore always aggregated before a left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import TOKEN_AMOUNT
from chaintally.functions.clock import to_local_timestamp
from chaintally.operators.decode import TRANSFER_COLUMNS
from chaintally.operators.joins import allow_skew_split
from chaintally.settings import DEFAULTS, Settings

JOIN_KEYS = ["transaction_hash", "block_number", "timestamp"]

_TRANSFER_COLUMNS = ("from_address", "to_address", "value_usdt")


def _drop_null_keys(df: DataFrame) -> DataFrame:
    """Filter out null join keys, as an inner join does implicitly, so that all joins reuse one scan and shuffle."""
    return df.filter(" and ".join(f"{key} is not null" for key in JOIN_KEYS))


def _distinct_transfer_keys(transfers: DataFrame) -> DataFrame:
    return allow_skew_split(
        _drop_null_keys(transfers).selectExpr(*JOIN_KEYS).distinct()
    )


def _format_transaction_columns(
    df: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Select the transaction columns used by the analyses, with rounded amounts and local timestamps."""
    return df.withColumn(
        "wall_clock", to_local_timestamp("timestamp", settings.time_zone)
    ).selectExpr(
        "block_number",
        "timestamp as unix_timestamp",
        "wall_clock as timestamp",
        "transaction_hash",
        "from_address as tx_from_address",
        "to_address as tx_to_address",
        f"round(value, {settings.value_places}) as tx_value_eth",
        f"round(gas_price, {settings.gas_places}) as tx_gas_price_eth",
        "gas_used as tx_gas_used",
        f"round(gas_fee, {settings.gas_places}) as tx_gas_fee_eth",
        *extra_columns,
    )


def _join_transfers(
    transactions: DataFrame, transfers: DataFrame, how: str, settings: Settings
) -> DataFrame:
    logs = transfers.selectExpr(
        *JOIN_KEYS, *(f"{name} as log_{name}" for name in _TRANSFER_COLUMNS)
    )
    joined = _drop_null_keys(transactions).join(logs, JOIN_KEYS, how)
    return _format_transaction_columns(
        joined, settings, *(f"log_{name}" for name in _TRANSFER_COLUMNS)
    )


def enriched(
    transactions: DataFrame, transfers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left-join transactions to transfers, returning one row per transfer, or one row for a transaction with none.

    Implemented as the union of an inner join and an anti join, which reuse one shuffle of the transactions and
    both support skew splitting.
    """
    unmatched = anti_join_transfers(transactions, transfers, settings)
    return inner_join_transfers(transactions, transfers, settings).unionByName(
        unmatched, allowMissingColumns=True
    )


def inner_join_transfers(
    transactions: DataFrame, transfers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one enriched row per matching transaction-transfer pair."""
    return _join_transfers(transactions, transfers, "inner", settings)


def anti_join_transfers(
    transactions: DataFrame, transfers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return transactions with no matching transfer, using the ten transaction columns of the enriched table."""
    return _format_transaction_columns(
        _drop_null_keys(transactions).join(
            _distinct_transfer_keys(transfers), JOIN_KEYS, "left_anti"
        ),
        settings,
    )


def with_aggregated_transfers(
    transactions: DataFrame, transfers: DataFrame, *aggregates: str
) -> DataFrame:
    """Add the SQL `aggregates` of each transaction's transfers, or nulls if it has none."""
    aggregated = transfers.groupBy(*JOIN_KEYS).agg(*map(F.expr, aggregates))
    return transactions.join(allow_skew_split(aggregated), JOIN_KEYS, "left")


def with_largest_transfer(
    transactions: DataFrame, transfers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one enriched row per transaction, with its largest transfer as `log_value_usdt` (null if none)."""
    joined = with_aggregated_transfers(
        transactions, transfers, "max(value_usdt) as log_value_usdt"
    )
    return _format_transaction_columns(joined, settings, "log_value_usdt")


def summarize_transfers(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each transaction with its transfer count, distinct receiver count, and total and largest amount."""
    aggregates = (
        "count(*) as n_transfers",
        "count(distinct to_address) as n_token_receivers",
        "sum(value_usdt) as usdt_total",
        "max(value_usdt) as usdt_largest",
    )
    return with_aggregated_transfers(transactions, transfers, *aggregates).selectExpr(
        "block_number",
        "transaction_hash",
        "from_address",
        "to_address",
        "value",
        "gas_fee",
        "coalesce(n_transfers, 0) as n_transfers",
        "coalesce(n_token_receivers, 0) as n_token_receivers",
        f"cast(coalesce(usdt_total, 0) as {TOKEN_AMOUNT}) as usdt_total",
        "usdt_largest",
    )


def find_orphan_transfers(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return transfers with no matching transaction. `reason` indicates whether the hash exists in another block."""
    transaction_keys = _drop_null_keys(transactions).select(*JOIN_KEYS).distinct()
    unmatched = transfers.join(
        allow_skew_split(transaction_keys), JOIN_KEYS, "left_anti"
    )
    known_hashes = (
        transaction_keys.select("transaction_hash")
        .distinct()
        .withColumn("reason", F.lit("other_block"))
    )
    orphans = unmatched.join(
        allow_skew_split(known_hashes), "transaction_hash", "left"
    ).fillna({"reason": "no_transaction"})
    return orphans.select(*TRANSFER_COLUMNS, "reason")
