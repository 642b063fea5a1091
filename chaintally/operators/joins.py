"""Helpers for skewed joins and size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.runtime import materialize_with_count

MAX_BROADCAST_BYTES = 64 * 2**20

NUMBER_BYTES = 16


def fits_broadcast(n_rows: int, row_bytes: int) -> bool:
    """Return whether `n_rows` fixed-width rows fit within the broadcast size limit."""
    return n_rows * row_bytes <= MAX_BROADCAST_BYTES


def lookup(df: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint to `df` if it is small enough; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(n_rows, row_bytes) else df


def materialize_block_numbers(df: DataFrame) -> DataFrame:
    """Materialize the distinct block numbers and broadcast them if they fit, to filter a table during its scan."""
    return lookup(
        *materialize_with_count(df.select("block_number").distinct()), NUMBER_BYTES
    )


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Pass `df` through a no-op generator to hide its partitioning from the optimizer.

    Adaptive query execution splits a skewed partition only if each side of the join reads its own shuffle
    and no downstream operator relies on the join's partitioning. Use this between a potentially skewed join
    and an aggregation on the same key, whichever comes first.

    The generator also blocks predicate and projection pushdown, so multiple references to the result
    within one query reuse the same scans and shuffles.
    """
    return df.selectExpr("inline(array(struct(*)))")


def prefilter(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to rows whose `key` occurs in `keys_df`, allowing false positives from 64-bit hash collisions.

    `key` is a SQL expression valid on both DataFrames. The distinct hashes are counted first. If they can be
    broadcast, `df` is filtered during its scan; otherwise this falls back to a regular semi join.
    """
    fingerprint = F.expr(f"xxhash64({key})")
    fingerprints, count = materialize_with_count(
        keys_df.select(fingerprint.alias("fingerprint")).distinct()
    )
    if fits_broadcast(count, NUMBER_BYTES):
        fingerprints = F.broadcast(fingerprints)
    return df.join(fingerprints, fingerprint == F.col("fingerprint"), "left_semi")
