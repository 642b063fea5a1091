"""Build the edges of the payment graph: payments between two distinct, non-zero addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import TOKEN_AMOUNT
from chaintally.operators.joins import allow_skew_split
from chaintally.settings import ZERO_ADDRESS


def _filter_payments(df: DataFrame) -> DataFrame:
    return df.filter(
        f"amount > 0 and from_address != to_address and '{ZERO_ADDRESS}' not in (from_address, to_address)"
    )


def coin_flows(transactions: DataFrame) -> DataFrame:
    """Return ETH payments, with `token_amount` set to 0."""
    return _filter_payments(
        transactions.selectExpr(
            "'eth' as asset",
            "from_address",
            "to_address",
            "timestamp as time",
            "transaction_hash",
            "value as amount",
            f"cast(0 as {TOKEN_AMOUNT}) as token_amount",
        )
    )


def token_flows(enriched_transfers: DataFrame) -> DataFrame:
    """Return token payments. `amount` is a double; `token_amount` holds the exact value for comparisons."""
    transfers = enriched_transfers.selectExpr(
        "'usdt' as asset",
        "log_from_address as from_address",
        "log_to_address as to_address",
        "unix_timestamp as time",
        "transaction_hash",
        "double(log_value_usdt) as amount",
        "log_value_usdt as token_amount",
    )
    # Prevent predicate pushdown: nearly all transfers pass this filter, and pushdown would decode amounts repeatedly.
    return _filter_payments(allow_skew_split(transfers))


def payment_flows(transactions: DataFrame, enriched_transfers: DataFrame) -> DataFrame:
    """Return all ETH and token payments, excluding mints, burns, self-payments and zero amounts."""
    return coin_flows(transactions).unionByName(token_flows(enriched_transfers))


def aggregate_by_counterparty(flows: DataFrame) -> DataFrame:
    """Compute the flow count, total amount, and first and last timestamp per asset, sender and receiver."""
    return flows.groupBy("asset", "from_address", "to_address").agg(
        F.count("*").alias("n_flows"),
        F.sum("amount").alias("total_amount"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
