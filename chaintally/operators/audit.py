"""Audit the ingested history: gaps, replaced blocks, late arrivals and ranges that are ready to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.buckets import bucket_start
from chaintally.functions.clock import to_local_date
from chaintally.functions.hextext import parse_uint32
from chaintally.operators.joins import allow_skew_split
from chaintally.operators.ordered import prefix_max, prefix_min, with_prefix_aggregates
from chaintally.operators.versions import block_summaries, latest_per_block
from chaintally.runtime import union_all
from chaintally.settings import DEFAULTS, Settings


def find_missing_ranges(block_fetches: DataFrame) -> DataFrame:
    """Find the maximal contiguous ranges of missing or malformed blocks. Cost does not grow with gap length.

    Each block is grouped into the range that starts right after the previous valid block. A group therefore
    contains the malformed blocks of a range and the valid block, if any, that ends it.
    """
    blocks = latest_per_block(block_summaries(block_fetches)).selectExpr(
        "block_number",
        "unix_timestamp is not null and n_transactions is not null as sound",
    )
    with_last_valid = with_prefix_aggregates(
        blocks,
        [],
        "block_number",
        last_sound=prefix_max("if(sound, block_number, null)"),
        lowest=prefix_min("block_number"),
    )
    ranges = with_last_valid.groupBy(
        F.expr("coalesce(last_sound + 1, lowest, block_number) as first_block")
    ).agg(
        F.expr("max(if(sound, block_number - 1, block_number)) as last_block"),
        F.expr("count_if(not sound) as n_damaged"),
    )
    return ranges.filter("last_block >= first_block").selectExpr(
        "first_block",
        "last_block",
        "last_block - first_block + 1 - n_damaged as n_absent",
        "n_damaged",
    )


def summarize_replaced_blocks(block_fetches: DataFrame) -> DataFrame:
    """For each replaced block version, count the transactions that stayed in the block, moved or were dropped."""
    explode_hashes_sql = "explode_outer(array_distinct(transform(hashes, text -> lower(text)))) as tx_hash"
    versions = allow_skew_split(
        block_fetches.groupBy(
            "block_number", F.lower("block_hash").alias("old_hash")
        ).agg(
            F.max_by("txs.tx_hash", "fetched_at").alias("hashes"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    current = latest_per_block(versions).withColumnRenamed("old_hash", "new_hash")
    version_keys = ["block_number", "old_hash", "new_hash"]
    replaced = versions.join(
        current.select("block_number", "new_hash"), "block_number"
    ).filter("old_hash != new_hash")
    replaced = replaced.selectExpr(*version_keys, explode_hashes_sql)

    current_block_txs = current.selectExpr(
        "block_number", explode_hashes_sql, "true as stayed"
    )
    on_chain_hashes = current_block_txs.selectExpr(
        "tx_hash", "true as found"
    ).distinct()
    return (
        replaced.join(current_block_txs, ["block_number", "tx_hash"], "left")
        .join(allow_skew_split(on_chain_hashes), "tx_hash", "left")
        .groupBy(*version_keys)
        .agg(
            F.expr("count(stayed) as n_stayed"),
            F.expr("count(found) - count(stayed) as n_moved"),
            F.expr("count(tx_hash) - count(found) as n_dropped"),
        )
    )


def compute_arrival_delays(
    headers: DataFrame,
    fetches: dict[str, DataFrame],
    late_seconds: int = 600,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise ingestion latency (fetch time minus block time) per local block date and raw table in `fetches`.

    Includes every row whose block has a valid timestamp in `headers`. Rows are pre-aggregated by block and
    arrival second before the join to block timestamps.
    """
    arrivals = union_all(
        df.selectExpr(
            f"'{name}' as raw_table",
            "block_number",
            "unix_seconds(fetched_at) as arrived",
        )
        for name, df in fetches.items()
    )
    block_timestamps = headers.select(
        "block_number", parse_uint32("block_time").alias("mined")
    ).filter("mined is not null")
    delays = (
        arrivals.groupBy(*arrivals.columns)
        .count()
        .join(block_timestamps, "block_number")
    )
    return delays.groupBy(
        to_local_date("mined", settings.time_zone).alias("day"), "raw_table"
    ).agg(
        F.expr("sum(count) as n_fetches"),
        F.expr(f"sum(if(arrived - mined > {late_seconds}, count, 0)) as n_late"),
        F.expr(
            "sum(double(arrived - mined) * count) / sum(count) as mean_delay_seconds"
        ),
        F.expr("max(arrived - mined) as max_delay_seconds"),
    )


def compute_range_statuses(
    blocks: DataFrame,
    rejected: DataFrame,
    transactions: DataFrame,
    transfers: DataFrame,
    range_size: int,
) -> DataFrame:
    """Mark each range of `range_size` blocks as `done`, with row counts, or `failed`, with its first rejected record.

    Invalid blocks and transactions take precedence over invalid logs, which are often just a consequence of them.
    """
    error_sql = """struct(entity = 'log' as is_log, block_number,
        concat_ws(' ', 'block ' || block_number || ': invalid', entity, tx_hash, '(' || reason || ')') as message)"""
    status_inputs = union_all(
        [
            blocks.select("block_number"),
            rejected.selectExpr("block_number", f"{error_sql} as fault"),
            transactions.groupBy("block_number").agg(
                F.count("*").alias("n_transactions")
            ),
            transfers.groupBy("block_number").agg(F.count("*").alias("n_transfers")),
        ]
    )
    ranges = status_inputs.groupBy(
        bucket_start("block_number", range_size).alias("first_block")
    ).agg(
        F.min("fault").alias("fault"),
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("n_transfers").alias("n_transfers"),
    )
    return ranges.selectExpr(
        "first_block",
        "if(fault is null, 'done', 'failed') as status",
        "fault.block_number as failed_block",
        "fault.message as error_message",
        "if(fault is null, coalesce(n_transactions, 0), 0) as n_transactions",
        "if(fault is null, coalesce(n_transfers, 0), 0) as n_transfers",
    )
