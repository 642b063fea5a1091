"""Jobs that decode raw tables into typed tables and quarantine invalid records.

Each job processes `settings.blocks` and overwrites exactly that range in its output, so reruns are idempotent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.functions.buckets import bucket_start
from chaintally.ledger import CollectedRecords, ProvidedRecords, Ledger
from chaintally.operators import audit, decode, swaps, tokens, versions
from chaintally.plans.landing import write_blocks
from chaintally.runtime import materialize, scratch_scope, union_all
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.raw import FETCH_TABLES, RawFolder
from chaintally.sources.store import PartitionWrite, Store, Table


def enforce_strictness(
    quarantine: dict[str, DataFrame], settings: Settings
) -> dict[str, DataFrame]:
    """Return `quarantine` unchanged. In strict mode, raise if it contains any records."""
    if settings.strict:
        decode.raise_if_quarantined(union_all(quarantine.values()))
    return quarantine


def transaction_tables(ledger: Ledger) -> dict[str, DataFrame]:
    """Return the transactions table and its quarantine table, keyed by name."""
    quarantine = enforce_strictness(
        {"rejected_transactions": ledger.rejected_transactions()}, ledger.settings
    )
    return {"transactions": ledger.transactions, **quarantine}


def transfer_tables(ledger: Ledger) -> dict[str, DataFrame]:
    """Return the token transfers table and its quarantine table, keyed by name."""
    quarantine = enforce_strictness(
        {"rejected_logs": ledger.rejected_logs()}, ledger.settings
    )
    return {"token_transfers": ledger.token_transfers, **quarantine}


def ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decode blocks and receipts into the `transactions` table, with amounts in ETH and gas fees."""
    store = Store(spark, out_dir)
    write_blocks(
        store,
        transaction_tables(Ledger.open(spark, data_dir, settings, pinned=True)),
        settings,
    )
    return store.read_blocks("transactions", settings.blocks)


def ingest_token_transfers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decode the token's transfer logs into the `token_transfers` table, with block times and amounts."""
    store = Store(spark, out_dir)
    write_blocks(
        store,
        transfer_tables(Ledger.open(spark, data_dir, settings, pinned=True)),
        settings,
    )
    return store.read_blocks("token_transfers", settings.blocks)


def enriched_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join transactions to their token transfers, write the result to `enriched`, and register it as a temp view."""
    ledger = Ledger.open(spark, data_dir, settings, pinned=True)
    store = Store(spark, out_dir)
    quarantine = enforce_strictness(ledger.quarantine(), settings)
    write_blocks(store, {"enriched": ledger.enriched, **quarantine}, settings)
    store.read("enriched").createOrReplaceTempView("enriched")
    return store.read_blocks("enriched", settings.blocks)


def invalid_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List all rejected blocks, transactions and transfer logs, and write them to `quarantine` with raw fields."""
    store = Store(spark, out_dir)
    rejected = union_all(Ledger.open(spark, data_dir, settings).quarantine().values())
    write_blocks(store, {"quarantine": rejected}, settings)
    return store.read_blocks("quarantine", settings.blocks).drop("raw_fields")


def all_token_transfers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decode the transfers of every token in `token_contracts`, scaling amounts by each token's decimals.

    The table is partitioned by block range and clustered by token, so filters on either skip most unrelated data.
    """
    records = CollectedRecords.open(spark, data_dir, settings)
    store = Store(spark, out_dir)
    contracts = records.raw["token_contracts"]
    validated_logs = materialize(decode.validate_logs(records.known_token_logs))
    quarantine = enforce_strictness(
        {"all_rejected_logs": decode.rejected_logs(validated_logs)}, settings
    )
    table = Table(
        "all_token_transfers",
        "block_number",
        settings.part_blocks,
        cluster_by="contract_address",
    )
    transfers_write = store.replace_blocks(
        table, tokens.scale_transfers(validated_logs, contracts), settings.blocks
    )
    write_blocks(store, quarantine, settings, transfers_write)
    return store.read_blocks(table.name, settings.blocks)


def token_swaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect transactions whose sender exchanged one known token for another, and write them to `token_swaps`."""
    records = CollectedRecords.open(spark, data_dir, settings)
    store = Store(spark, out_dir)
    transfers = materialize(
        records.known_token_transfers().drop(
            "symbol", "log_index", "timestamp", "amount"
        )
    )
    write_blocks(
        store,
        {
            "token_swaps": swaps.detect_swaps(
                Ledger(records, settings).transactions, transfers
            )
        },
        settings,
    )
    return store.read_blocks("token_swaps", settings.blocks)


def strict_range_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    range_blocks: int = 10,
    parts_per_commit: int = 4,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest history in atomic block ranges, and return the status of every range.

    A range with an invalid record writes no data and reports that record in its status; other ranges are
    unaffected. History is processed in batches of `parts_per_commit` partitions, and each batch writes its
    transactions, transfers and statuses in a single commit. Reruns skip decoding and writing completed ranges
    and retry the rest. The range that contained the chain head is reprocessed once it has new blocks.
    """
    _require_whole_ranges(range_blocks, settings)
    store = Store(spark, out_dir)
    raw = RawFolder(spark, data_dir, settings.file_format)
    if ("transactions" in store or "token_transfers" in store) and store.progress.get(
        "range_blocks"
    ) != range_blocks:
        raise ValueError(
            f"{store.root} holds tables that were not ingested in ranges of {range_blocks} blocks"
        )
    status_table = Table("range_status", "first_block", settings.part_blocks)
    block_numbers = union_all(
        raw[name].selectExpr("block_number as first_block")
        for name in ("chain_blocks", "event_logs")
    )
    partitions = status_table.parts_of(
        settings.blocks.select(block_numbers, "first_block")
    )
    batches = [
        status_table.span_of(partitions[i : i + parts_per_commit])
        for i in range(0, len(partitions), parts_per_commit)
    ]
    head = versions.get_chain_head(raw["chain_blocks"])
    for block_range in [
        settings.blocks.within(batch.first, batch.last) for batch in batches
    ] or [settings.blocks]:
        with scratch_scope(spark):
            _ingest_ranges(
                store,
                raw,
                status_table,
                range_blocks,
                head,
                replace(settings, blocks=block_range, strict=False),
            )
    return store.read_blocks(status_table.name, settings.blocks).drop("head")


def _ingest_ranges(
    store: Store,
    raw: RawFolder,
    status_table: Table,
    range_blocks: int,
    head: int | None,
    settings: Settings,
) -> None:
    """Validate and commit the pending ranges in `settings.blocks`, recording the chain `head` in each status."""
    in_range = bucket_start("block_number", range_blocks) == F.col("first_block")
    completed_ranges = None
    if status_table.name in store:
        completed_ranges = store.read_blocks(status_table.name, settings.blocks).filter(
            "status = 'done'"
        )
    has_new_blocks = F.col("head") < F.least(
        F.col("first_block") + range_blocks - 1, F.lit(head)
    )

    def filter_pending(df: DataFrame) -> DataFrame:
        return (
            df
            if completed_ranges is None
            else df.join(
                completed_ranges.filter(~has_new_blocks), in_range, "left_anti"
            )
        )

    fetches = {name: raw[name] for name in FETCH_TABLES}
    records = CollectedRecords(
        fetches | {"chain_blocks": filter_pending(fetches["chain_blocks"])}, settings
    )
    pending_records = ProvidedRecords(
        records.blocks, records.receipts, filter_pending(records.transfer_logs)
    )
    ledger = Ledger(pending_records, settings, pinned=True)
    rejected = union_all(ledger.quarantine().values())
    tables = {
        "transactions": ledger.transactions,
        "token_transfers": ledger.token_transfers,
    }
    statuses = audit.compute_range_statuses(
        records.block_fetches, rejected, *tables.values(), range_blocks
    )
    statuses = materialize(statuses.withColumn("head", F.lit(head).cast("bigint")))
    valid_ranges = statuses.filter("status = 'done'").select("first_block")
    stale_partitions = (
        []
        if completed_ranges is None
        else status_table.parts_of(completed_ranges.filter(has_new_blocks))
    )

    def build_write(name: str, df: DataFrame) -> PartitionWrite:
        df = df.join(valid_ranges, in_range, "left_semi")
        if stale_partitions:
            df = df.unionByName(
                store.read(name, stale_partitions).join(statuses, in_range, "left_anti")
            )
        return PartitionWrite(
            Table.by_block(name, settings.part_blocks), df, stale_partitions
        )

    status_write = store.upsert(
        status_table,
        statuses,
        statuses.select("first_block"),
        status_table.parts_of(statuses),
    )
    store.commit(
        *(build_write(name, df) for name, df in tables.items()),
        status_write,
        range_blocks=range_blocks,
    )


def _require_whole_ranges(range_blocks: int, settings: Settings) -> None:
    """Raise unless partitions and the selected blocks align with range boundaries.

    A range split by either could be marked done with rows missing.
    """
    block_range = settings.blocks
    boundaries = (
        settings.part_blocks,
        block_range.first or 0,
        0 if block_range.last is None else block_range.last + 1,
    )
    if range_blocks < 1 or any(boundary % range_blocks for boundary in boundaries):
        raise ValueError(
            f"part_blocks and the selected blocks must consist of whole ranges of {range_blocks}"
        )
