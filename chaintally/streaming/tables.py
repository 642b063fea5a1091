"""Incrementally maintain the transactions table, the token transfers table and per-address token totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import TOKEN_AMOUNT, sum_token_amounts
from chaintally.functions.rows import explode_variants_sql
from chaintally.ledger import Ledger
from chaintally.operators import decode, versions
from chaintally.runtime import materialize_with_metrics, union_all
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.store import PartitionWrite, Store, Table, Update
from chaintally.streaming import records
from chaintally.streaming.maintenance import Batch, MaintenanceStream
from chaintally.streaming.records import LOG_KEY, LiveRecords, live_table

ADDRESS_PARTITIONS = 32


def _build_upserts(
    tables: dict[str, DataFrame], live_records: LiveRecords
) -> list[Update]:
    return [
        live_records.amend(name, df) for name, df in tables.items()
    ] + live_records.updates


def maintain_transactions(
    blocks: DataFrame, receipts: DataFrame, settings: Settings = DEFAULTS
) -> MaintenanceStream:
    """Maintain `transactions` and `rejected_transactions`. A transaction stays rejected until its receipt arrives."""

    def apply_batch(store: Store, batch: Batch) -> list[Update]:
        live_records = LiveRecords(store, batch, settings)
        ledger = Ledger(live_records, settings, pinned=True)
        tables = {
            "transactions": ledger.transactions,
            "rejected_transactions": ledger.rejected_transactions(),
        }
        return _build_upserts(tables, live_records)

    changes = [
        records.block_changes(blocks, settings),
        records.receipt_changes(blocks, receipts, settings),
    ]
    return MaintenanceStream(union_all(changes), apply_batch)


def maintain_token_transfers(
    blocks: DataFrame, logs: DataFrame, settings: Settings = DEFAULTS
) -> MaintenanceStream:
    """Maintain `token_transfers` and `rejected_logs`. A log stays rejected until its block arrives."""

    def apply_batch(store: Store, batch: Batch) -> list[Update]:
        live_records = LiveRecords(store, batch, settings)
        ledger = Ledger(live_records, settings, pinned=True)
        return _build_upserts(
            {
                "token_transfers": ledger.token_transfers,
                "rejected_logs": ledger.rejected_logs(),
            },
            live_records,
        )

    changes = [
        records.block_changes(versions.block_headers(blocks), settings),
        records.log_changes(logs, settings),
    ]
    return MaintenanceStream(union_all(changes), apply_batch)


def maintain_net_flows(
    all_blocks: DataFrame,
    logs: DataFrame,
    settings: Settings = DEFAULTS,
    address_partitions: int = ADDRESS_PARTITIONS,
) -> MaintenanceStream:
    """Maintain `token_totals` in `address_partitions` hash partitions. `all_blocks` must be a complete, static table.

    For each changed log, the stored version is retracted and the new version is added, so only
    the addresses in those two versions are re-aggregated and written.
    """
    totals_table = Table(
        "token_totals",
        f"pmod(xxhash64(address), {address_partitions})",
        cluster_by="address",
    )
    logs_table = live_table("held_logs", settings)
    headers_table = live_table("held_headers", settings)

    def apply_batch(store: Store, batch: Batch) -> list[Update]:
        if headers_table.name not in store:
            store.commit(
                PartitionWrite(
                    headers_table,
                    versions.latest_per_block(versions.block_headers(all_blocks)),
                )
            )
        headers = store.read(headers_table.name, batch.parts)
        changed_keys = batch.of("log").select(*LOG_KEY)
        incoming_logs = records.changed_transfer_logs(batch)

        entries = _entries(incoming_logs, headers, 1, settings)
        if logs_table.name in store:
            superseded_logs = store.read(logs_table.name, batch.parts).join(
                changed_keys, LOG_KEY, "left_semi"
            )
            entries = entries.unionByName(
                _entries(superseded_logs, headers, -1, settings)
            )
        deltas, metrics = materialize_with_metrics(
            _aggregate_net_flows(entries), parts=F.collect_set(totals_table.part())
        )
        addresses = deltas.select("address")
        updated_totals = _aggregate_net_flows(
            store.merged(totals_table, deltas, metrics["parts"]).join(
                addresses, "address", "left_semi"
            )
        )
        return [
            store.amend(
                totals_table,
                updated_totals.filter("n_in + n_out > 0"),
                addresses,
                metrics["parts"],
            ),
            store.amend(logs_table, incoming_logs, changed_keys, batch.parts),
        ]

    return MaintenanceStream(records.log_changes(logs, settings), apply_batch)


def _entries(
    logs: DataFrame, headers: DataFrame, sign: int, settings: Settings
) -> DataFrame:
    """Return sender and recipient deltas for each valid transfer in `logs`. `sign` is 1 to add or -1 to retract."""
    validated_logs = decode.validate_logs(
        versions.filter_canonical_logs(logs, headers), settings.token_decimals
    )
    signed_amount = f"{sign} * value_usdt"
    entries_sql = explode_variants_sql(
        {
            "address": "to_address",
            "n_in": str(sign),
            "n_out": "0",
            "received": signed_amount,
        },
        {
            "address": "from_address",
            "n_in": "0",
            "n_out": str(sign),
            "sent": signed_amount,
        },
    )
    return decode.select_valid_transfers(validated_logs).selectExpr(entries_sql)


def _aggregate_net_flows(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("address").agg(
        F.sum("n_in").alias("n_in"),
        F.sum("n_out").alias("n_out"),
        sum_token_amounts("received").alias("received"),
        sum_token_amounts("sent").alias("sent"),
    )
    return totals.withColumn(
        "net_flow", F.expr(f"cast(received - sent as {TOKEN_AMOUNT})")
    )
