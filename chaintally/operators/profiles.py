"""Build per-address activity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql


def build_address_events(
    transactions: DataFrame, enriched_transfers: DataFrame
) -> DataFrame:
    """Explode each transaction and transfer into a sender event and a receiver event.

    `role` is `sent`, `received`, `token_sent` or `token_received`, and `peer` is the counterparty.
    """

    def explode_roles_sql(prefix: str, sender: str, receiver: str) -> str:
        return explode_variants_sql(
            {"role": f"'{prefix}sent'", "address": sender, "peer": receiver},
            {"role": f"'{prefix}received'", "address": receiver, "peer": sender},
        )

    coin_events = transactions.selectExpr(
        explode_roles_sql("", "from_address", "to_address"),
        "timestamp as time",
        "value as amount",
        "gas_fee",
        "gas_used",
    )
    token_events = enriched_transfers.selectExpr(
        explode_roles_sql("token_", "log_from_address", "log_to_address"),
        "unix_timestamp as time",
        "double(log_value_usdt) as amount",
    )
    return coin_events.filter("address is not null").unionByName(
        token_events, allowMissingColumns=True
    )


def build_profiles(events: DataFrame) -> DataFrame:
    """Aggregate `build_address_events` output into counts, ETH volumes, fees and first/last seen times per address."""
    return events.groupBy("address").agg(
        F.expr("count_if(role = 'sent') as n_sent"),
        F.expr("count_if(role = 'received') as n_received"),
        F.expr("sum(if(role = 'sent', amount, 0)) as eth_sent"),
        F.expr("sum(if(role = 'received', amount, 0)) as eth_received"),
        F.expr("sum(if(role = 'sent', gas_fee, 0)) as fees_paid"),
        F.expr("count_if(role = 'token_sent') as n_token_sent"),
        F.expr("count_if(role = 'token_received') as n_token_received"),
        F.expr("min(time) as first_seen"),
        F.expr("max(time) as last_seen"),
    )
