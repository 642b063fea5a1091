"""Explode each row into multiple rows, avoiding the repeated input scans of a union."""

from __future__ import annotations


def explode_variants_sql(*variants: dict[str, str]) -> str:
    """Build a `stack` expression for `selectExpr` that emits one row per variant.

    Each variant maps output columns to SQL expressions. Columns missing from a variant are null in its row.
    """
    columns = list(dict.fromkeys(column for variant in variants for column in variant))
    values = [variant.get(column, "null") for variant in variants for column in columns]
    return f"stack({len(variants)}, {', '.join(values)}) as ({', '.join(columns)})"
