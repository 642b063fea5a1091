"""Screen addresses against a manually maintained watchlist.

These joins use no broadcast hints. Spark broadcasts the watchlist if its files are small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintally.operators.joins import allow_skew_split


def _entries(watchlist: DataFrame, column: str) -> DataFrame:
    return watchlist.selectExpr(f"lower(trim(address)) as {column}")


def filter_listed(df: DataFrame, column: str, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose lowercase address in `column` is on the watchlist."""
    return df.join(_entries(watchlist, column), column, "left_semi").select(*df.columns)


def filter_unlisted(df: DataFrame, column: str, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose lowercase address in `column` is not on the watchlist."""
    return df.join(_entries(watchlist, column), column, "left_anti").select(*df.columns)


def with_watchlist_flags(flows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add `from_listed` and `to_listed` to rows that have a `from_address` and a `to_address`."""
    for side in ("from", "to"):
        listed = allow_skew_split(
            _entries(watchlist, f"{side}_address").distinct()
        ).selectExpr("*", f"true as {side}_listed")
        flows = flows.join(listed, f"{side}_address", "left")
    return flows.fillna(False, ["from_listed", "to_listed"])
