"""Detect token swaps: transactions in which the sender exchanged one token for another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql

_TRANSACTION_KEYS = ["block_number", "transaction_hash"]

# Amounts have up to 38 digits, so the high and low 19 digits are summed separately to avoid decimal overflow.
_SPLIT_BASE = f"{10**19}BD"


def detect_swaps(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return transactions whose sender has a net outflow of exactly one token and a net inflow of exactly one other.

    `transfers` comes from `tokens.scale_transfers`. Net amounts are exact; magnitudes of 10^38 or more become null.
    """
    leg_exprs = {
        f"{side}_{name}": f"max(if({condition}, {column}, null))"
        for side, condition in (("sold", "is_loss"), ("bought", "not is_loss"))
        for name, column in (("contract", "contract_address"), ("raw", "magnitude"))
    }
    is_swap = F.expr("count(*) = 2 and count_if(is_loss) = 1 as is_swap")
    by_trader = _compute_net_amounts(transfers).groupBy(*_TRANSACTION_KEYS, "trader")
    swaps = by_trader.agg(
        is_swap, *(F.expr(sql).alias(name) for name, sql in leg_exprs.items())
    ).filter("is_swap")
    transfer_counts = transfers.groupBy(*_TRANSACTION_KEYS).agg(
        F.count("*").alias("n_transfers")
    )
    sender_swaps = transactions.withColumnRenamed("from_address", "trader").join(
        swaps, [*_TRANSACTION_KEYS, "trader"]
    )
    return sender_swaps.join(transfer_counts, _TRANSACTION_KEYS).select(
        *_TRANSACTION_KEYS, "trader", "to_address", *leg_exprs, "n_transfers", "gas_fee"
    )


def _compute_net_amounts(transfers: DataFrame) -> DataFrame:
    """Return non-zero net amounts per transaction, trader and contract, as an `is_loss` flag and a `magnitude`."""
    sides_sql = explode_variants_sql(
        {"trader": "to_address", "sign": "1Y"},
        {"trader": "from_address", "sign": "-1Y"},
    )
    signed_amounts = transfers.selectExpr(
        *_TRANSACTION_KEYS,
        "contract_address",
        "lpad(string(raw_amount), 38, '0') as digits",
        sides_sql,
    )
    partial_sums = (
        F.expr(f"sum(sign * cast({half}(digits, 19) as decimal(19, 0))) as {half}_sum")
        for half in ("left", "right")
    )
    return (
        signed_amounts.groupBy(*_TRANSACTION_KEYS, "trader", "contract_address")
        .agg(*partial_sums)
        .withColumn("low", F.expr(f"pmod(right_sum, {_SPLIT_BASE})"))
        .withColumn("high", F.expr(f"left_sum + (right_sum - low) div {_SPLIT_BASE}"))
        .filter("high != 0 or low != 0")
        .selectExpr(
            "*",
            "high < 0 as is_loss",
            f"""if(high < 0, try_add(try_multiply(-1 - high, {_SPLIT_BASE}), {_SPLIT_BASE} - low),
                             try_add(try_multiply(high, {_SPLIT_BASE}), low)) as magnitude""",
        )
    )
