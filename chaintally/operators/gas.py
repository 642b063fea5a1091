"""Gas price and fee statistics per day, block and receiver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators.analyses import FEE_STATISTICS, aggregate_fees_by_cohort
from chaintally.operators.ordered import with_prefix_aggregates, prefix_sum
from chaintally.runtime import materialize

PRICE_PERCENTILES = {"p10_price": 10, "median_price": 50, "p90_price": 90}


def compare_daily_fees(enriched: DataFrame) -> DataFrame:
    """Compute fee statistics per local day for rows with and without a token transfer."""
    return aggregate_fees_by_cohort(
        enriched,
        {"n_rows": "count({fee})", **FEE_STATISTICS},
        F.expr("date(timestamp) as day"),
    )


def compute_price_distribution(
    transactions: DataFrame, by: tuple[str, ...] = ("block_number",)
) -> DataFrame:
    """Compute exact nearest-rank gas price percentiles and the gas-weighted mean price for each block.

    `by` lists the block key and any other block-level columns to keep. Each window partition holds the distinct
    prices of one block. These come from a single input record, so they fit in one task.
    """
    price_totals = transactions.groupBy(*by, "gas_price").agg(
        F.count("*").alias("n"),
        F.sum("gas_used").alias("gas"),
        F.sum("gas_fee").alias("fees"),
    )
    price_window = Window.partitionBy("block_number").orderBy("gas_price")
    block_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = price_totals.withColumns(
        {"up_to": F.sum("n").over(price_window), "total": F.sum("n").over(block_window)}
    )
    return cumulative.groupBy(*by).agg(
        F.sum("n").alias("n_transactions"),
        F.sum("gas").alias("gas_used"),
        F.min("gas_price").alias("min_price"),
        *(
            F.expr(
                f"min(if(up_to * 100 >= total * {percentile}, gas_price, null)) as {name}"
            )
            for name, percentile in PRICE_PERCENTILES.items()
        ),
        F.max("gas_price").alias("max_price"),
        F.expr("try_divide(sum(fees), sum(gas)) as weighted_price"),
    )


def find_overpayments(transactions: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return transactions that paid more than `factor` times their block's median gas price, with the excess fee."""
    output_columns = ("block_number", "transaction_hash", "from_address", "gas_price")
    fees = materialize(transactions.select(*output_columns, "gas_used", "gas_fee"))
    medians = compute_price_distribution(fees).select("block_number", "median_price")
    overpaid = fees.join(medians, "block_number").filter(
        F.col("gas_price") > factor * F.col("median_price")
    )
    return overpaid.selectExpr(
        *output_columns,
        "median_price",
        "(gas_price - median_price) * gas_used as excess_fee",
    )


def compute_receiver_costs(transactions: DataFrame) -> DataFrame:
    """Aggregate gas and fees per receiver and rank by gas used. `transactions` must have a `failed` column.

    The rank is a running count over the distinct gas totals, which avoids sorting all receivers in one task.
    """
    receivers = materialize(
        transactions.groupBy("to_address").agg(
            F.count("*").alias("n_transactions"),
            F.sum("gas_used").alias("gas_used"),
            F.sum("gas_fee").alias("gas_fees"),
            F.count_if("failed").alias("n_failed"),
            F.expr("sum(if(failed, gas_fee, 0)) as failed_fees"),
        )
    )
    receiver_counts = (
        receivers.groupBy("gas_used")
        .count()
        .withColumn("descending", -F.col("gas_used"))
    )
    ranks = with_prefix_aggregates(
        receiver_counts, [], "descending", n_above=prefix_sum("count")
    )
    ranks = ranks.selectExpr("gas_used", "1 + coalesce(n_above, 0) as gas_rank")
    return receivers.join(ranks, "gas_used").select(*receivers.columns, "gas_rank")
