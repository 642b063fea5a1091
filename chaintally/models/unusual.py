"""Detect anomalous token transfers with the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012).

Each feature in `TRAITS` is binned, and the model stores the count per bin. A transfer's surprisal for a
feature is the log ratio of the largest bin count to the count of its own bin. The score is the sum of the
surprisals, and the feature that contributes most is reported as the main reason.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.joins import allow_skew_split

TRANSFER_COLUMNS = (
    "block_number",
    "timestamp",
    "transaction_hash",
    "log_from_address",
    "log_to_address",
    "log_value_usdt",
    "tx_gas_fee_eth",
)

# Binning expression per feature. All but the hour are log-scaled, so none has more than about 150 bins.
TRAITS = {
    "amount": "2 * magnitude",
    "amount_for_sender": "2 * (magnitude - sender_magnitude)",
    "fee": "2 * log10(tx_gas_fee_eth + 1e-12)",
    "gas_price_for_block": "2 * (price_level - block_price_level)",
    "hour_of_day": "hour(timestamp) div 3",
    "sender_burst": "log2(n_of_sender_in_block)",
    "sender_activity": "log2(n_of_sender) / 2",
    "receiver_activity": "log2(n_of_receiver) / 2",
    "pair_repetition": "log2(n_of_pair)",
}

# Group-level statistics joined onto each transfer, keyed by grouping columns.
_CONTEXT_AGGREGATIONS = {
    ("log_from_address",): (
        "count(*) as n_of_sender",
        "avg(magnitude) as sender_magnitude",
    ),
    ("log_to_address",): ("count(*) as n_of_receiver",),
    ("log_from_address", "log_to_address"): ("count(*) as n_of_pair",),
    ("log_from_address", "block_number"): ("count(*) as n_of_sender_in_block",),
    ("block_number",): ("avg(price_level) as block_price_level",),
}


def with_binned_features(token_rows: DataFrame) -> DataFrame:
    """Return each transfer with its bin for every feature in `TRAITS`."""
    transfers = token_rows.selectExpr(
        *TRANSFER_COLUMNS,
        "log10(double(log_value_usdt) + 0.01) as magnitude",
        "log2(tx_gas_price_eth + 1e-12) as price_level",
    )
    joined = transfers
    for keys, aggregates in _CONTEXT_AGGREGATIONS.items():
        joined = joined.join(
            allow_skew_split(transfers.groupBy(*keys).agg(*map(F.expr, aggregates))),
            list(keys),
        )
    return joined.selectExpr(
        *TRANSFER_COLUMNS,
        *(f"int(rint({sql})) as {name}" for name, sql in TRAITS.items()),
    )


def fit(binned: DataFrame) -> DataFrame:
    """Build the histogram model by counting transfers per `trait` and `bin`."""
    bins = binned.selectExpr(
        explode_variants_sql(*({"trait": f"'{name}'", "bin": name} for name in TRAITS))
    )
    return bins.groupBy("trait", "bin").agg(F.count("*").alias("n_transfers"))


def score(model: DataFrame, binned: DataFrame) -> DataFrame:
    """Compute each transfer's `score` (0 if all its bins are the most frequent) and its top feature, `main_reason`."""
    histograms: dict[str, dict[int, int]] = {name: {} for name in TRAITS}
    for row in model.collect():
        histograms[row.trait][row.bin] = row.n_transfers
    surprisals = binned.withColumns(
        {name: _surprisal(name, bin_counts) for name, bin_counts in histograms.items()}
    )
    reasons = ", ".join(
        f"struct({name} as surprise, '{name}' as trait)" for name in TRAITS
    )
    total = " + ".join(TRAITS)
    return surprisals.selectExpr(
        *TRANSFER_COLUMNS,
        f"{total} as score",
        f"if({total} > 0, greatest({reasons}).trait, null) as main_reason",
    )


def _surprisal(feature: str, bin_counts: dict[int, int]) -> Column:
    """Return the surprisal of a feature's bin. Bins unseen in training get a pseudocount of 0.5."""
    max_count = max(bin_counts.values(), default=1)
    entries = ", ".join(
        f"{bin_id}, {math.log(max_count / count)!r}d"
        for bin_id, count in sorted(bin_counts.items())
    )
    return F.expr(
        f"coalesce(try_element_at(cast(map({entries}) as map<int, double>), {feature}), ln({2 * max_count}))"
    )
