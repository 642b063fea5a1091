"""Fixed-width integer bucketing for block numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(value: str, width: int) -> Column:
    """Round `value` down to a multiple of `width`."""
    return F.expr(f"({value}) - pmod({value}, {width})")


def bucket_number(value: str, width: int) -> Column:
    """Floor-divide `value` by `width` using integer arithmetic."""
    return F.expr(f"(({value}) - pmod({value}, {width})) div {width}")
