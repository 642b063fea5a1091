"""Streaming monitors for chain activity and feed health."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.clock import SECONDS_PER_DAY
from chaintally.functions.hextext import (
    normalize_hash,
    is_address,
    is_hash,
    parse_uint32,
    topic_to_address,
)
from chaintally.functions.rows import explode_variants_sql
from chaintally.operators import versions
from chaintally.operators.ordered import prefix_max, with_prefix_aggregates
from chaintally.operators.watchlist import filter_listed
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.store import PartitionWrite, Store, Table, Update
from chaintally.streaming.maintenance import (
    Batch,
    MaintenanceStream,
    aggregate_and_route,
    tag_changes,
)
from chaintally.streaming.records import block_changes, live_table


def maintain_slow_block_alerts(
    blocks: DataFrame, settings: Settings = DEFAULTS
) -> MaintenanceStream:
    """Maintain `slow_block_alerts`: non-empty blocks more than `max_gap_seconds` after the previous non-empty block.

    A partition's first alert depends on the last block of the previous non-empty partition, however far back.
    `part_ends` stores each partition's last block, and a change also recomputes the next partition's alerts.
    """
    summaries_table = live_table("held_blocks", settings)
    alerts_table = live_table("slow_block_alerts", settings)
    boundaries_table = Table("part_ends")

    def apply_batch(store: Store, batch: Batch) -> list[PartitionWrite]:
        nonempty_parts = (
            alerts_table.parts_of(store.read(boundaries_table.name))
            if boundaries_table.name in store
            else []
        )
        next_indices = (bisect_right(nonempty_parts, part) for part in batch.parts)
        parts = sorted(
            {
                *batch.parts,
                *(
                    nonempty_parts[index]
                    for index in next_indices
                    if index < len(nonempty_parts)
                ),
            }
        )
        is_affected = alerts_table.part().isin(parts)

        latest_blocks = versions.latest_per_block(
            store.merged(summaries_table, batch.of("block"), parts)
        )
        block_times = latest_blocks.filter(
            "unix_timestamp is not null and n_transactions > 0"
        )
        block_times = block_times.select("block_number", "unix_timestamp")
        if boundaries_table.name in store:
            block_times = block_times.unionByName(
                store.read(boundaries_table.name).filter(~is_affected)
            )
        block_struct = "struct(block_number, unix_timestamp)"
        gaps = with_prefix_aggregates(
            block_times, [], "block_number", previous=prefix_max(block_struct)
        ).selectExpr(
            "block_number",
            "unix_timestamp",
            "previous.block_number as prev_block_number",
            "unix_timestamp - previous.unix_timestamp as time_diff_in_seconds",
        )
        return [
            PartitionWrite(summaries_table, latest_blocks, parts),
            PartitionWrite(
                alerts_table,
                gaps.filter(
                    is_affected
                    & (F.col("time_diff_in_seconds") > settings.max_gap_seconds)
                ),
                parts,
            ),
            PartitionWrite(
                boundaries_table,
                block_times.groupBy(alerts_table.part())
                .agg(F.expr(f"max({block_struct}) as last"))
                .select("last.*"),
            ),
        ]

    return MaintenanceStream(
        block_changes(versions.block_summaries(blocks), settings), apply_batch
    )


def maintain_activity_windows(
    blocks: DataFrame, window_seconds: int = 300, slide_seconds: int = 60
) -> MaintenanceStream:
    """Maintain `activity_windows`: block and transaction counts over sliding windows of block time.

    A correction can move a block out of a window, and a max aggregate does not support retraction. Window
    membership is therefore stored by day, and the windows of affected days are re-aggregated.
    """
    if slide_seconds < 1 or window_seconds < 1 or window_seconds % slide_seconds:
        raise ValueError("window_seconds must be a positive multiple of slide_seconds")
    members_table = Table("window_members", "window_start", SECONDS_PER_DAY)
    windows_table = Table("activity_windows", "window_start", SECONDS_PER_DAY)
    slide_offsets = f"sequence(0, {window_seconds // slide_seconds - 1})"
    window_starts = F.expr(
        f"transform({slide_offsets}, step -> (unix_timestamp div {slide_seconds} - step) * {slide_seconds})"
    )

    def apply_batch(store: Store, batch: Batch) -> list[PartitionWrite]:
        changed_blocks = batch.of("block")
        new_members = changed_blocks.filter("n_transactions is not null").withColumn(
            "window_start", F.explode(window_starts)
        )
        new_members = new_members.filter(members_table.part() == F.col("home"))
        new_members = new_members.select(
            "window_start", "block_number", "n_transactions"
        )
        current_members = store.merged(
            members_table,
            new_members,
            batch.parts,
            drop=changed_blocks.select("block_number"),
        )
        totals = current_members.groupBy("window_start").agg(
            F.count("*").alias("n_blocks"),
            F.sum("n_transactions").alias("n_transactions"),
            F.max("n_transactions").alias("largest_block"),
        )
        return [
            PartitionWrite(members_table, current_members, batch.parts),
            PartitionWrite(windows_table, totals, batch.parts),
        ]

    events = versions.block_summaries(blocks).withColumn(
        "window_start", F.explode(window_starts)
    )
    events = events.withColumn("home", members_table.part())
    latest_version = F.expr(
        "max(struct(fetched_at, unix_timestamp, n_transactions)) as version"
    )
    changes = aggregate_and_route(events, ["block_number"], latest_version).select(
        "home", "block_number", "version.*"
    )
    return MaintenanceStream(tag_changes(changes, "block", F.col("home")), apply_batch)


def maintain_overdue_receipts(
    blocks: DataFrame, receipts: DataFrame, timeout_seconds: int = 600
) -> MaintenanceStream:
    """Maintain `overdue_receipts`: transactions with no valid receipt within `timeout_seconds` of first being seen.

    A transaction is inserted when first seen without a receipt, and deleted if one arrives within the timeout.
    """
    table = Table("overdue_receipts", "unix_seconds(seen_at)", SECONDS_PER_DAY)
    is_overdue = f"receipt_at is null or unix_micros(receipt_at) - unix_micros(seen_at) > {timeout_seconds * 10**6}"

    def apply_batch(store: Store, batch: Batch) -> list[Update]:
        changed_txs = batch.of("transaction")
        overdue_txs = (
            changed_txs.filter(table.part() == F.col("home"))
            .filter(is_overdue)
            .drop("home")
        )
        return [
            store.amend(
                table, overdue_txs, changed_txs.select("transaction_hash"), batch.parts
            )
        ]

    tx_events = blocks.selectExpr(
        "explode(txs.tx_hash) as tx_hash", "fetched_at as seen_at"
    )
    receipt_events = receipts.filter(parse_uint32("gas_used").isNotNull()).selectExpr(
        "tx_hash", "fetched_at as receipt_at"
    )
    events = tx_events.unionByName(receipt_events, allowMissingColumns=True).filter(
        is_hash("tx_hash")
    )
    events = events.withColumns(
        {"transaction_hash": normalize_hash("tx_hash"), "home": table.part()}
    )
    min_timestamps = (F.min(name).alias(name) for name in ("seen_at", "receipt_at"))
    return MaintenanceStream(
        tag_changes(
            aggregate_and_route(events, ["transaction_hash"], *min_timestamps),
            "transaction",
            F.col("home"),
        ),
        apply_batch,
    )


def watchlist_alerts(
    blocks: DataFrame,
    logs: DataFrame,
    watchlist: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit one alert per transaction, role and watchlisted address, including those in superseded fetches.

    Alerts are never retracted, so the stream is append-only and its state holds only the emitted alerts.
    """

    def unpivot_addresses(df: DataFrame, **expr_by_role: str) -> DataFrame:
        roles = (
            {"role": f"'{role}'", "text": address_expr}
            for role, address_expr in expr_by_role.items()
        )
        return df.selectExpr("tx_hash", explode_variants_sql(*roles))

    tx_addresses = unpivot_addresses(
        blocks.selectExpr("inline(txs)"), tx_from="from_address", tx_to="to_address"
    )
    transfer_logs = logs.filter(versions.is_token_transfer(settings))
    log_addresses = unpivot_addresses(
        transfer_logs, log_from="get(topics, 1)", log_to="get(topics, 2)"
    )
    valid_addresses = tx_addresses.filter(is_address("text")).unionByName(
        log_addresses.filter(is_hash("text"))
    )
    normalized_addresses = valid_addresses.filter(is_hash("tx_hash")).select(
        normalize_hash("tx_hash").alias("transaction_hash"),
        "role",
        topic_to_address("text").alias("address"),
    )
    return filter_listed(normalized_addresses, "address", watchlist).dropDuplicates()
