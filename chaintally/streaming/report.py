"""Refresh the 18 analyses of the latest blocks as the chain head advances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintally.ledger import ProvidedRecords, Ledger
from chaintally.operators import reporting, versions
from chaintally.runtime import union_all
from chaintally.settings import DEFAULTS, BlockRange, Settings
from chaintally.sources.store import PartitionWrite, Store, Table
from chaintally.streaming import records
from chaintally.streaming.maintenance import Batch, MaintenanceStream

_BLOCKS = Table("window_blocks")
_RECEIPTS = Table("window_receipts")
_LOGS = Table("window_logs")


def maintain_latest_report(
    blocks: DataFrame,
    receipts: DataFrame,
    logs: DataFrame,
    watchlist: DataFrame,
    window_blocks: int = 10,
    settings: Settings = DEFAULTS,
) -> MaintenanceStream:
    """Publish all 18 results in a single commit after every batch.

    The chain head never moves backward, so only the window's blocks and receipts, plus logs from its first
    block onward, are stored. Receipts that arrive before their block are buffered in the state store.
    """

    def apply_batch(store: Store, batch: Batch) -> list[PartitionWrite]:
        fetches = store.merged(_BLOCKS, batch.of("block"))
        head = versions.get_chain_head(fetches)
        retention_range = (
            BlockRange()
            if head is None
            else BlockRange(BlockRange.ending_at(head, window_blocks).first)
        )
        latest_blocks = versions.latest_per_block(retention_range.select(fetches))

        tx_hashes = (
            latest_blocks.selectExpr("explode(txs.tx_hash) as text")
            .selectExpr("lower(text) as tx_hash")
            .distinct()
        )
        incoming_receipts = batch.of("receipt").drop("block_number")
        retained_receipts = store.merged(
            _RECEIPTS, incoming_receipts, drop=incoming_receipts.select("tx_hash")
        )
        retained_receipts = retained_receipts.join(
            tx_hashes, "tx_hash", "left_semi"
        ).distinct()

        changed_log_keys = batch.of("log").select(*records.LOG_KEY)
        retained_logs = store.merged(
            _LOGS, records.changed_transfer_logs(batch), drop=changed_log_keys
        )
        retained_logs = retention_range.select(retained_logs)

        canonical_logs = versions.filter_canonical_logs(retained_logs, latest_blocks)
        window_records = ProvidedRecords(
            latest_blocks, versions.with_hash_key(retained_receipts), canonical_logs
        )
        report = reporting.build_full_report(
            Ledger(window_records, settings).views(), watchlist, settings
        )
        window_writes = [
            PartitionWrite(_BLOCKS, latest_blocks),
            PartitionWrite(_RECEIPTS, retained_receipts),
            PartitionWrite(_LOGS, retained_logs),
        ]
        return window_writes + [
            PartitionWrite(Table(name), result) for name, result in report.items()
        ]

    changes = [
        records.block_changes(blocks, settings),
        records.receipt_changes(blocks, receipts, settings),
        records.log_changes(logs, settings),
    ]
    return MaintenanceStream(union_all(changes), apply_batch)
