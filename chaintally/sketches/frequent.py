"""Find heavy-hitter addresses by share of transactions using frequent-items sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql

# Per-task sketches are first merged in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 64


def find_frequent_addresses(
    transactions: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return estimated counts for senders and receivers with at least `min_share` of all transactions.

    The estimation error is at most `max_error` of the total, so every address at or above `min_share` is
    returned and none below `min_share - 2 * max_error` is. Only sketches are shuffled, never raw addresses.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    cutoff = min_share - max_error
    # A sketch with m slots has an error of at most 3.5 / m of the total, and Spark uses a load factor of 0.75.
    max_tracked = math.ceil(0.75 * 3.5 / max_error)
    top_k = math.ceil(1 / max(cutoff - max_error, max_error)) + 1

    address_roles = transactions.selectExpr(
        explode_variants_sql(
            {"role": "'tx_from'", "address": "from_address"},
            {"role": "'tx_to'", "address": "to_address"},
        ),
        f"spark_partition_id() % {MERGE_GROUPS} as merge_group",
    )
    return (
        address_roles.groupBy("role", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(address, {max_tracked}) as sketch"),
        )
        .groupBy("role")
        .agg(
            F.sum("n").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) as sketch"),
        )
        .selectExpr(
            "role",
            f"inline(approx_top_k_estimate(sketch, {top_k})) as (address, n_estimate)",
            "n_total",
        )
        .filter(f"address is not null and n_estimate >= {cutoff}d * n_total")
    )
