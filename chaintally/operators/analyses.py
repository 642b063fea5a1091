"""The 18 standard analyses: eleven over all transactions and seven over token transfers.

They count enriched rows, so a transaction with m token transfers counts m times. Pass the output of
`enrich.with_largest_transfer` instead to count each transaction once. Results are sorted, with ranking
ties broken by the other columns in ascending order, so no result depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.functions.clock import to_local_timestamp
from chaintally.operators.ordered import prefix_max, with_prefix_aggregates
from chaintally.operators.watchlist import filter_listed
from chaintally.settings import DEFAULTS, ZERO_ADDRESS, Settings

# Cohort labels for rows without and with a token transfer.
GENERAL_COHORT = "general_transactions"
TOKEN_COHORT = "tether_transactions"

FEE_STATISTICS = {
    "min_gas_fee": "min({fee})",
    "max_gas_fee": "max({fee})",
    "avg_gas_fee": "avg({fee})",
    "stddev_gas_fee": "stddev_samp({fee})",
}

IS_BURN = f"log_to_address = '{ZERO_ADDRESS}' and log_from_address != '{ZERO_ADDRESS}'"
IS_MINT = f"log_from_address = '{ZERO_ADDRESS}' and log_to_address != '{ZERO_ADDRESS}'"

_TRANSACTION_ID_COLUMNS = ("block_number", "timestamp", "transaction_hash")


def ranking_order(columns: list[str]) -> list[Column]:
    """Return sort expressions: the last column descending, then the others ascending with nulls last."""
    *tie_breakers, measure = columns
    return [F.desc(measure), *map(F.asc_nulls_last, tie_breakers)]


def _sort_by_rank(df: DataFrame) -> DataFrame:
    return df.orderBy(*ranking_order(df.columns))


def _top_k_rows(df: DataFrame, settings: Settings, *columns: str) -> DataFrame:
    return _sort_by_rank(df.select(*columns)).limit(settings.top_k)


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("n_transactions"))


def _top_k_by_count(df: DataFrame, key: str, settings: Settings) -> DataFrame:
    return _sort_by_rank(
        _count_by_key(df, key).filter(F.col("n_transactions") >= settings.min_count)
    ).limit(settings.top_k)


def count_rows(df: DataFrame) -> DataFrame:
    """Count the enriched rows or token rows in `df`."""
    return df.agg(F.count("*").alias("n_total_transactions"))


def top_tx_by_value(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows with the highest ETH value."""
    return _top_k_rows(
        enriched,
        settings,
        *_TRANSACTION_ID_COLUMNS,
        "tx_from_address",
        "tx_to_address",
        "tx_value_eth",
    )


def duplicate_hashes(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most frequent hashes, which are mostly transactions with many token transfers."""
    return _top_k_by_count(enriched, "transaction_hash", settings)


def activity_peaks(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the local timestamps, to the second, with the most enriched rows or token rows."""
    return _sort_by_rank(_count_by_key(df, "timestamp")).limit(settings.top_k)


def top_tx_by_gas_fee(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows with the highest gas fees."""
    columns = (
        "transaction_hash",
        "tx_value_eth",
        "tx_gas_price_eth",
        "tx_gas_used",
        "tx_gas_fee_eth",
    )
    return _top_k_rows(enriched, settings, *columns)


def watchlist_senders(enriched: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count rows per sender on the watchlist."""
    return _sort_by_rank(
        _count_by_key(
            filter_listed(enriched, "tx_from_address", watchlist), "tx_from_address"
        )
    )


def watchlist_receivers(enriched: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count rows per receiver on the watchlist."""
    return _sort_by_rank(
        _count_by_key(
            filter_listed(enriched, "tx_to_address", watchlist), "tx_to_address"
        )
    )


def compute_block_intervals(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each block with a valid transaction, compute the time since the previous such block. Output is unsorted."""
    blocks = transactions.groupBy("block_number").agg(
        F.max("timestamp").alias("unix_timestamp")
    )
    lagged = with_prefix_aggregates(
        blocks,
        [],
        "block_number",
        previous=prefix_max("struct(block_number, unix_timestamp)"),
    )
    return lagged.withColumn(
        "timestamp", to_local_timestamp("unix_timestamp", settings.time_zone)
    ).selectExpr(
        "block_number",
        "timestamp",
        "unix_timestamp",
        "previous.unix_timestamp as unix_prev_timestamp",
        "coalesce(unix_timestamp - previous.unix_timestamp, 0) as time_diff_in_seconds",
    )


def block_intervals(intervals: DataFrame) -> DataFrame:
    """Sort the output of `compute_block_intervals` by block number."""
    return intervals.orderBy("block_number")


def slow_blocks(intervals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter `compute_block_intervals` output to gaps above `settings.max_gap_seconds`, a sign of network problems."""
    slow_intervals = intervals.filter(
        F.col("time_diff_in_seconds") > settings.max_gap_seconds
    )
    return slow_intervals.drop("time_diff_in_seconds").orderBy("block_number")


def frequent_senders(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most frequent transaction senders."""
    return _top_k_by_count(enriched, "tx_from_address", settings)


def frequent_receivers(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most frequent transaction receivers. Contract creations are grouped under a null receiver."""
    return _top_k_by_count(enriched, "tx_to_address", settings)


def token_top_by_value(
    token_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the largest token transfers."""
    return _top_k_rows(
        token_rows,
        settings,
        *_TRANSACTION_ID_COLUMNS,
        "log_from_address",
        "log_to_address",
        "log_value_usdt",
    )


def token_frequent_senders(
    token_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most frequent token senders."""
    return _top_k_by_count(token_rows, "log_from_address", settings)


def token_frequent_receivers(
    token_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most frequent token receivers."""
    return _top_k_by_count(token_rows, "log_to_address", settings)


def aggregate_fees_by_cohort(
    enriched: DataFrame, aggregates: dict[str, str], *keys: Column
) -> DataFrame:
    """Aggregate the gas fees of both cohorts in one pass; an empty cohort still produces a row.

    `aggregates` maps output names to SQL templates, where `{fee}` is a placeholder for one cohort's fees.
    """
    cohort_predicates = {
        GENERAL_COHORT: "log_value_usdt is null",
        TOKEN_COHORT: "log_value_usdt is not null",
    }
    cohorts = []
    for label, predicate in cohort_predicates.items():
        fee = f"if({predicate}, tx_gas_fee_eth, null)"
        fields = ", ".join(
            f"{sql.format(fee=fee)} as {name}" for name, sql in aggregates.items()
        )
        cohorts.append(F.expr(f"struct('{label}' as cohort, {fields})"))
    grouped = enriched.groupBy(*keys).agg(F.array(*cohorts).alias("cohorts"))
    return grouped.selectExpr("*", "inline(cohorts)").drop("cohorts")


def gas_fee_comparison(enriched: DataFrame) -> DataFrame:
    """Return fee statistics for rows without a token transfer, then for rows with one."""
    return aggregate_fees_by_cohort(enriched, FEE_STATISTICS).withColumnRenamed(
        "cohort", "table"
    )


def token_burns(token_rows: DataFrame) -> DataFrame:
    """Count the transfers that burn tokens."""
    return token_rows.filter(IS_BURN).agg(F.count("*").alias("n_burning_logs"))
