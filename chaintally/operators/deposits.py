"""Detect exchange deposit addresses and cluster senders by address reuse (Victor, Financial Cryptography 2020)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.clock import SECONDS_PER_DAY
from chaintally.graph.components import connected_components
from chaintally.operators.joins import allow_skew_split
from chaintally.operators.watchlist import filter_listed, filter_unlisted
from chaintally.runtime import materialize


def count_deposits(
    flows: DataFrame,
    exchange_wallets: DataFrame,
    max_seconds: int = SECONDS_PER_DAY,
    min_share: float = 0.95,
) -> DataFrame:
    """Count `n_deposits` per sender and receiver: flows promptly forwarded to an exchange almost in full.

    Forwarding flows are bucketed by time and amount, so the range join probes at most six buckets per flow.
    A bucket is narrower than the range of matching amounts, so only its minimum and maximum amount per
    timestamp are needed. This bounds the bucket size even for a hot address.
    """
    if not 0 < min_share < 1 or max_seconds < 1:
        raise ValueError(
            "min_share must lie between 0 and 1, and max_seconds must be positive"
        )

    def bucket_sql(amount: str) -> str:
        return f"floor(ln({amount}) / {-0.99 * math.log(min_share)}d)"

    flows = flows.select("asset", "from_address", "to_address", "time", "amount")
    external_flows = materialize(
        filter_unlisted(flows, "from_address", exchange_wallets)
    )
    forwarded = (
        filter_listed(external_flows, "to_address", exchange_wallets)
        .selectExpr(
            "asset as coin", "from_address as forwarder", "time as moment", "amount"
        )
        .withColumn("cell", F.expr(bucket_sql("amount")))
        .groupBy("coin", "forwarder", "cell", "moment")
        .agg(F.min("amount").alias("least"), F.max("amount").alias("most"))
    )
    forwarders = allow_skew_split(
        forwarded.selectExpr("coin as asset", "forwarder as to_address").distinct()
    )
    payments = (
        external_flows.join(forwarders, forwarders.columns, "left_semi")
        .groupBy(*external_flows.columns)
        .count()
    )
    min_amount = f"{min_share}d * amount"
    probes = payments.selectExpr(
        "*",
        f"explode(sequence({bucket_sql(min_amount)}, {bucket_sql('amount')})) as level",
    )
    probes = probes.selectExpr(
        "*",
        f"explode(sequence(time div {max_seconds}, time div {max_seconds} + 1)) as period",
    )
    is_forwarded = F.expr(
        f"""asset = coin and to_address = forwarder and level = cell and period = moment div {max_seconds}
            and moment - time between 1 and {max_seconds}
            and (least between {min_amount} and amount or most between {min_amount} and amount)"""
    )
    deposits = (
        probes.join(forwarded, is_forwarded, "left_semi")
        .select(*payments.columns)
        .distinct()
    )
    return deposits.groupBy("from_address", "to_address").agg(
        F.sum("count").alias("n_deposits")
    )


def resolve_deposit_owners(deposits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the senders from `count_deposits` with their cluster, and each `deposit_address` with its `owner`.

    Each sender is linked to the minimum sender address of each of its deposit addresses, which yields the same
    connected components as linking all pairs.
    """
    min_senders = deposits.groupBy("to_address").agg(
        F.min("from_address").alias("address")
    )
    edges = deposits.join(allow_skew_split(min_senders), "to_address").selectExpr(
        "from_address", "address as to_address"
    )
    clusters = materialize(
        connected_components(edges).toDF("address", "owner", "owner_size")
    )
    deposit_owners = min_senders.join(clusters, "address").selectExpr(
        "to_address as deposit_address", "owner"
    )
    address_counts = deposit_owners.groupBy("owner").agg(
        F.count("*").alias("n_deposit_addresses")
    )
    senders = deposits.groupBy(F.col("from_address").alias("address")).agg(
        F.sum("n_deposits").alias("n_deposits")
    )
    sender_owners = senders.join(clusters, "address").join(
        allow_skew_split(address_counts), "owner"
    )
    return (
        sender_owners.select(
            "address", "n_deposits", "owner", "owner_size", "n_deposit_addresses"
        ),
        deposit_owners,
    )
