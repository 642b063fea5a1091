"""Skew-resistant lags, running totals and as-of lookups that avoid moving a whole key or table into one partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators.joins import allow_skew_split

SLICE_BITS = 16

PrefixAggregate = tuple[Callable[[str], Column], str]


def prefix_sum(expr: str) -> PrefixAggregate:
    """Define a sum of the SQL expression `expr` for `with_prefix_aggregates`."""
    return F.sum, expr


def prefix_max(expr: str) -> PrefixAggregate:
    """Define a maximum of `expr` for `with_prefix_aggregates`. A position-first struct selects the latest row."""
    return F.max, expr


def prefix_min(expr: str) -> PrefixAggregate:
    """Define a minimum of `expr` for `with_prefix_aggregates`."""
    return F.min, expr


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    slice_by: str | None = None,
    **aggregates: PrefixAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the rows with the same keys and a lower `position`.

    The column is null if there are no preceding rows. `position` is a non-null integer column and must be
    unique per key, so callers must aggregate ties first.

    Positions are split into slices of 2^16 values, which bounds each window partition even for a hot key. Only
    one total per slice is sorted per key: at most 2^16 rows for block times, and one per 65,536 blocks
    for block numbers. The running total of preceding slices is then carried into each slice as an extra first row.
    A non-integer position requires `slice_by`, a SQL expression that is non-decreasing in the position.
    """
    slice_id = F.expr(slice_by) if slice_by else F.shiftright(position, SLICE_BITS)
    input_columns = {name: F.expr(expr) for name, (_, expr) in aggregates.items()}
    sliced = allow_skew_split(df).withColumns({"_slice": slice_id, **input_columns})

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    slice_prefixes = slice_totals.withColumns(aggregate_preceding(keys, "_slice"))
    return (
        sliced.unionByName(slice_prefixes, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_slice"], position))
        .filter(f"{position} is not null")
        .drop("_slice")
    )
