"""Compute balances and supply for the tracked token, and process transfers of other tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.amounts import (
    TOKEN_AMOUNT,
    parse_token_amount,
    sum_token_amounts,
)
from chaintally.functions.clock import to_local_date
from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.analyses import IS_BURN, IS_MINT
from chaintally.operators.versions import has_transfer_topic
from chaintally.settings import DEFAULTS, ZERO_ADDRESS, Settings


def compute_daily_positions(token_rows: DataFrame) -> DataFrame:
    """Compute each address's inflow, outflow and running net position per active day.

    Each window partition has one row per day. Block times are below 2^32 seconds, so that is under 50,000 rows.
    """
    sides_sql = explode_variants_sql(
        {"address": "log_to_address", "received": "log_value_usdt"},
        {"address": "log_from_address", "sent": "log_value_usdt"},
    )
    daily_totals = (
        token_rows.selectExpr("date(timestamp) as day", sides_sql)
        .groupBy("address", "day")
        .agg(
            sum_token_amounts("received").alias("received"),
            sum_token_amounts("sent").alias("sent"),
        )
    )
    window = Window.partitionBy("address").orderBy("day")
    return daily_totals.withColumn(
        "net_position", F.sum(F.expr("received - sent")).over(window).cast(TOKEN_AMOUNT)
    )


def compute_supply_changes(token_rows: DataFrame) -> DataFrame:
    """Compute daily mints, burns and cumulative supply change. The unpartitioned window has only one row per day."""
    daily_totals = token_rows.groupBy(F.expr("date(timestamp) as day")).agg(
        F.expr(f"count_if({IS_MINT}) as n_mints"),
        F.expr(f"count_if({IS_BURN}) as n_burns"),
        sum_token_amounts(f"if({IS_MINT}, log_value_usdt, null)").alias("minted"),
        sum_token_amounts(f"if({IS_BURN}, log_value_usdt, null)").alias("burned"),
    )
    cumulative_change = F.sum(F.expr("minted - burned")).over(Window.orderBy("day"))
    return daily_totals.withColumn(
        "supply_change_to_date", cumulative_change.cast(TOKEN_AMOUNT)
    )


def filter_known_token_logs(
    log_fetches: DataFrame, contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter raw logs to transfer events of the tokens in `contracts`."""
    known_contracts = contracts.selectExpr("contract_address as known_contract")
    transfers = log_fetches.filter(has_transfer_topic(settings))
    return transfers.join(
        known_contracts, F.expr("lower(contract_address) = known_contract"), "left_semi"
    )


def scale_transfers(validated_logs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the valid rows from `decode.validate_logs`, with token symbols and amounts scaled by token decimals."""
    return (
        validated_logs.filter("reason is null")
        .join(contracts, "contract_address")
        .select(
            "contract_address",
            "symbol",
            "block_number",
            F.col("position").alias("log_index"),
            "timestamp",
            "from_address",
            "to_address",
            "transaction_hash",
            F.col("amount_digits").cast("decimal(38, 0)").alias("raw_amount"),
            parse_token_amount("amount_digits", "token_decimals").alias("amount"),
        )
    )


def compute_daily_volumes(
    transfers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate `scale_transfers` output into transfers, burns, distinct senders and volume per local day and token.

    Volume is a double because a token can report arbitrarily large amounts that would overflow a decimal sum.
    """
    return transfers.groupBy(
        to_local_date("timestamp", settings.time_zone).alias("day"),
        "contract_address",
        "symbol",
    ).agg(
        F.count("*").alias("n_transfers"),
        F.expr(
            f"count_if(to_address = '{ZERO_ADDRESS}' and from_address != to_address) as n_burns"
        ),
        F.count_distinct("from_address").alias("n_senders"),
        F.expr("sum(double(amount)) as volume"),
    )
