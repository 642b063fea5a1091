"""Estimate gas fee quantiles from a mergeable summary, avoiding a full sort."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintally.operators.analyses import aggregate_fees_by_cohort

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def estimate_fee_quantiles(
    enriched: DataFrame,
    percentiles: tuple[int, ...] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Return one observed `gas_fee` per cohort and percentile, with a rank error of at most `n_rows / accuracy`."""
    fractions = ", ".join(f"{percentile / 100}d" for percentile in percentiles)
    quantiles_sql = f"percentile_approx({{fee}}, array({fractions}), {accuracy})"
    cohorts = aggregate_fees_by_cohort(
        enriched, {"n_rows": "count({fee})", "fees": quantiles_sql}
    )
    exploded = cohorts.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(str, percentiles))})) as (place, percentile)",
    )
    return exploded.selectExpr(
        "cohort", "percentile", "n_rows", "get(fees, place) as gas_fee"
    )
