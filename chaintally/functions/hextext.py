"""Validate and decode the `0x`-prefixed hex strings that a node returns for hashes, addresses and quantities.

A valid string is `0x` followed only by hex digits. Case is ignored and whitespace is not trimmed. As a
quantity, a bare `0x` is 0. The predicates never return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts must stay below 10^38 to fit a Spark decimal; this is that limit as 32 hex digits.
_AMOUNT_LIMIT = format(10**38, "x")


def _unhex_sql(hex_col: str, n_digits: int) -> str:
    """Build SQL that decodes exactly `n_digits` digits, else null. `unhex` is several times faster than a regex."""
    has_valid_format = f"octet_length({hex_col}) = {n_digits + 2} and substr({hex_col}, 1, 2) in ('0x', '0X')"
    return f"unhex(if({has_valid_format}, substr({hex_col}, 3), null))"


def _is_hex_quantity_sql(hex_col: str, significant_digits: int) -> str:
    return rf"{hex_col} rlike r'^0[xX]0*+\p{{XDigit}}{{0,{significant_digits}}}\z'"


def is_hash(hex_col: str) -> Column:
    """Check whether `hex_col` is a valid hash or topic (64 hex digits)."""
    return F.expr(f"{_unhex_sql(hex_col, 64)} is not null")


def is_address(hex_col: str) -> Column:
    """Check whether `hex_col` is a valid address (40 hex digits)."""
    return F.expr(f"{_unhex_sql(hex_col, 40)} is not null")


def is_amount(hex_col: str) -> Column:
    """Check whether `hex_col` is a quantity below 10^38, allowing any number of leading zeros."""
    below_limit = f"octet_length({hex_col}) < 34 or lower(substr({hex_col}, -32)) < '{_AMOUNT_LIMIT}'"
    return F.expr(
        f"{hex_col} is not null and {_is_hex_quantity_sql(hex_col, 32)} and ({below_limit})"
    )


def parse_uint32(hex_col: str) -> Column:
    """Parse a hex quantity below 2^32, such as a block timestamp or gas amount, as a bigint; null otherwise."""
    return F.expr(
        f"if({_is_hex_quantity_sql(hex_col, 8)}, bigint(conv(substr('0' || substr({hex_col}, 3), -8), 16, 10)), null)"
    )


def hex_to_decimal_string(hex_col: str) -> Column:
    """Convert a hex quantity to a decimal string. Input that fails `is_amount` gives an undefined result, not an error.

    `conv` is limited to 64 bits, so larger quantities are converted in two halves.
    """
    padded = f"'{'0' * 32}' || substr({hex_col}, 3)"
    high, low = (f"conv(substr({padded}, {start}, 16), 16, 10)" for start in (-32, -16))
    combined = f"try_add(try_multiply(cast({high} as decimal(20, 0)), {2**64}), cast({low} as decimal(20, 0)))"
    fits_64_bits = (
        f"octet_length({hex_col}) <= 18 or substr({padded}, -32, 16) = '{'0' * 16}'"
    )
    return F.expr(f"if({fits_64_bits}, {low}, string({combined}))")


def hash_to_bytes(hex_col: str) -> Column:
    """Decode a hash to 32 bytes, a case-insensitive join key half the size of the string; null if invalid."""
    return F.expr(_unhex_sql(hex_col, 64))


def normalize_hash(hex_col: str) -> Column:
    """Normalize a hash to the format of the decoded tables: lowercase, without the `0x` prefix."""
    return F.expr(f"lower(substr({hex_col}, 3))")


def topic_to_address(topic: str) -> Column:
    """Extract the lowercase address from the last 20 bytes of a topic."""
    return F.expr(f"'0x' || lower(substr({topic}, -40))")
