"""Estimate a transaction's gas usage from the fields known before execution.

Gas usage depends on the code that a transaction calls, so the model is a lookup table of medians (which
minimise absolute error) by receiver and call kind. It falls back to the call kind's median, then the global
median. The model has a row per receiver, so it is stored as a table and applied with a join, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.joins import allow_skew_split
from chaintally.runtime import materialize

# Gas cost of a plain payment. Used as the estimate when every train row shares its receipt with a test row.
PAYMENT_GAS = 21_000

_CALL_KIND_SQL = "case when to_address is null then 'creation' when value > 0 then 'payment' else 'call' end"


def select_training_rows(df: DataFrame) -> DataFrame:
    """Return the `train` rows whose hash is not in `test`. Equal hashes share a receipt, which would leak the target."""
    test_hashes = df.filter("split = 'test'").select("transaction_hash").distinct()
    return df.filter("split = 'train'").join(
        allow_skew_split(test_hashes), "transaction_hash", "left_anti"
    )


def fit(df: DataFrame) -> DataFrame:
    """Build the lookup table from the `train` rows. It is empty only if there are no such rows."""
    model = materialize(_compute_median_gas(select_training_rows(df)))
    if not model.isEmpty():
        return model
    default_exprs = (
        "string(null) call_kind",
        "string(null) receiver",
        f"{PAYMENT_GAS}d median_gas",
        "0L n_examples",
    )
    return df.filter("split = 'train'").selectExpr(*default_exprs).distinct()


def _compute_median_gas(transactions: DataFrame) -> DataFrame:
    """Compute `median_gas` per `call_kind` and `receiver`; a null in either key is a wildcard.

    Gas is first rounded to three significant digits. Each median then uses at most a few thousand distinct
    values, even for a high-volume receiver, and does not depend on partitioning.
    """
    step = "power(10, greatest(length(string(gas_used)) - 3, 0))"
    grouping_sets_sql = explode_variants_sql(
        {
            "applies": "to_address is not null",
            "call_kind": _CALL_KIND_SQL,
            "receiver": "to_address",
        },
        {"applies": "true", "call_kind": _CALL_KIND_SQL},
        {"applies": "true"},
    )
    examples = transactions.selectExpr(
        grouping_sets_sql, f"rint(gas_used / {step}) * {step} as gas"
    ).filter("applies")
    histograms = examples.groupBy("call_kind", "receiver", "gas").count()
    return histograms.groupBy("call_kind", "receiver").agg(
        F.percentile("gas", 0.5, F.col("count")).alias("median_gas"),
        F.sum("count").alias("n_examples"),
    )


def predict(model: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add `predicted_gas` and `baseline_gas` (the global median). Requires `to_address` and `value` columns."""
    # Collects at most four rows: one per call kind plus the global median.
    fallbacks = {
        row.call_kind: row.median_gas
        for row in model.filter("receiver is null").collect()
    }
    global_median = F.lit(fallbacks.pop(None, None)).cast("double")
    kind_medians = [
        F.when(F.col("call_kind") == kind, median) for kind, median in fallbacks.items()
    ]
    receiver_medians = model.selectExpr(
        "call_kind", "receiver as to_address", "median_gas"
    )
    return (
        transactions.withColumn("call_kind", F.expr(_CALL_KIND_SQL))
        .join(receiver_medians, ["call_kind", "to_address"], "left")
        .select(
            *transactions.columns,
            F.coalesce("median_gas", *kind_medians, global_median).alias(
                "predicted_gas"
            ),
            global_median.alias("baseline_gas"),
        )
    )
