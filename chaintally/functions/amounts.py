"""Convert integer base-unit amounts to coin and token amounts, rounding exactly once.

Decimal division in Spark keeps only six decimal places at this precision, and casting to double before
dividing rounds twice. Both parsers therefore format the amount in scientific notation and cast that string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaintally.functions.hextext import hex_to_decimal_string

TOKEN_AMOUNT = "decimal(38, 2)"


def parse_coin_amount(hex_col: str, decimals: int) -> Column:
    """Return the hex quantity divided by 10^decimals as the nearest double. Validate the input with `is_amount`."""
    return F.concat(hex_to_decimal_string(hex_col), F.lit(f"e-{decimals}")).cast(
        "double"
    )


def parse_token_amount(digits: str, decimals: str | int) -> Column:
    """Divide the base-10 integer string `digits` by 10^decimals, rounding half-even to two decimal places.

    Return null if `decimals` is null or outside 0 to 38, or if the result overflows. The cast rounds
    half-up, so an amount exactly halfway above an even cent is first truncated to that cent.
    """
    is_halfway = (
        f"{decimals} >= 3 and endswith({digits}, '5' || repeat('0', {decimals} - 3))"
    )
    cent_is_even = (
        f"substr('0' || {digits}, 1 - {decimals}, 1) in ('0', '2', '4', '6', '8')"
    )
    whole_cents = f"'0' || substr({digits}, 1, length({digits}) + 2 - {decimals})"
    scientific = f"if({is_halfway} and {cent_is_even}, {whole_cents} || 'e-2', {digits} || 'e-' || {decimals})"
    return F.expr(
        f"if({decimals} between 0 and 38, try_cast({scientific} as {TOKEN_AMOUNT}), null)"
    )


def sum_token_amounts(amount: str) -> Column:
    """Return an aggregate expression for the exact sum of token amounts, or 0.00 if there are none."""
    return F.expr(f"cast(coalesce(sum({amount}), 0) as {TOKEN_AMOUNT})")
