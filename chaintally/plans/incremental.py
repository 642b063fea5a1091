"""Incrementally update the enriched table from the raw tables, without rebuilding history.

An increment contains the rows fetched after the `loaded_through` watermark, up to a cutoff. They are appended to the
`held_*` staging tables, so a record can be matched to a block or receipt that arrives later. Only affected blocks are
decoded again and written as a patch; the rest of history needs only a key scan and no shuffle. Enriched rows, staged
records and the watermark are committed atomically, so an interrupted run neither loses nor duplicates data.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.functions.amounts import sum_token_amounts
from chaintally.ledger import CollectedRecords, ProvidedRecords, Ledger
from chaintally.operators import versions
from chaintally.operators.joins import NUMBER_BYTES, lookup, prefilter, allow_skew_split
from chaintally.runtime import (
    materialize,
    materialize_with_metrics,
    shuffle_cleanup_scope,
    run_together,
    scratch_scope,
    union_all,
)
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.raw import FETCH_TABLES, RawFolder, RawTables
from chaintally.sources.store import PartitionWrite, Store, Table, Update

# The hash-to-block index stores an 8-byte fingerprint of each hash. A collision only costs decoding one extra block.
_HASH_FINGERPRINT = "xxhash64(lower(tx_hash)) as hash_print"


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    increments: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the rows fetched since the last run into `enriched`, and return control totals per block.

    New rows are loaded in `increments` batches covering equal time spans. Collectors must not add rows with a
    `fetched_at` at or before the watermark; such late rows trigger a warning. Streaming jobs have no such restriction.
    """
    if settings.strict or not settings.blocks.is_everything or increments < 1:
        raise ValueError(
            "an incremental load takes all blocks, in at least one step, and has no strict mode"
        )
    store = Store(spark, out_dir, settings.keep_versions)
    folder = RawFolder(spark, data_dir, settings.file_format)
    raw = {name: folder[name] for name in FETCH_TABLES}
    _warn_about_late_rows(store, raw)
    fetch_times = union_all(
        _filter_after_watermark(fetches, store).select("fetched_at")
        for fetches in raw.values()
    )
    min_micros, max_micros = fetch_times.selectExpr(
        "unix_micros(min(fetched_at))", "unix_micros(max(fetched_at))"
    ).first()
    if min_micros is not None:
        for step in range(1, increments + 1):
            load_increment(
                store,
                raw,
                min_micros + (max_micros - min_micros) * step // increments,
                settings,
            )
    elif "enriched" not in store:
        store.commit(_build_initial_load(raw, settings))
    by_block = store.read("enriched").groupBy("block_number")
    return by_block.agg(
        F.count("*").alias("n_rows"),
        F.count("log_value_usdt").alias("n_token_rows"),
        sum_token_amounts("log_value_usdt").alias("usdt_total"),
        F.sum("tx_gas_used").alias("gas_total"),
    )


def load_increment(
    store: Store, raw: RawTables, cutoff_micros: int, settings: Settings = DEFAULTS
) -> None:
    """Load the rows fetched up to `cutoff_micros` (epoch microseconds). No-op if the watermark has reached it."""
    watermark = store.progress.get("loaded_through")
    if watermark is not None and cutoff_micros <= watermark:
        return
    cutoff_filter = f"fetched_at <= timestamp_micros({cutoff_micros})"
    new_fetches = {
        name: _filter_after_watermark(raw[name], store).filter(cutoff_filter)
        for name in FETCH_TABLES
    }
    with scratch_scope(store.spark), shuffle_cleanup_scope(store.spark):
        increment = _Increment(store, new_fetches, settings)
        update = (
            _build_initial_load(new_fetches, settings)
            if watermark is None
            else increment.update()
        )
        store.commit(update, *increment.appends(), loaded_through=cutoff_micros)


def _filter_after_watermark(fetches: DataFrame, store: Store) -> DataFrame:
    watermark = store.progress.get("loaded_through")
    return (
        fetches
        if watermark is None
        else fetches.filter(f"fetched_at > timestamp_micros({watermark})")
    )


def _warn_about_late_rows(store: Store, raw: RawTables) -> None:
    watermark = store.progress.get("loaded_through")
    if watermark is None:
        return
    raw_times = union_all(raw[name].select("fetched_at") for name in FETCH_TABLES)
    staged_times = union_all(
        store.read(name).select("fetched_at")
        for name in ("held_blocks", "held_receipts", "held_log_keys")
    )
    n_late = (
        raw_times.filter(f"fetched_at <= timestamp_micros({watermark})").count()
        - staged_times.count()
    )
    if n_late > 0:
        warnings.warn(
            f"{n_late} raw rows came after their fetched_at was passed and are not loaded",
            stacklevel=3,
        )


def _enriched_table(settings: Settings) -> Table:
    return Table.by_block("enriched", settings.live_part_blocks)


def _build_initial_load(raw: RawTables, settings: Settings) -> PartitionWrite:
    return PartitionWrite(
        _enriched_table(settings),
        Ledger(CollectedRecords(raw, settings), settings).enriched,
    )


class _Increment:
    """A batch of new raw rows, combined with the rows already staged in the store."""

    def __init__(
        self, store: Store, new_fetches: RawTables, settings: Settings
    ) -> None:
        self.store, self.settings = store, settings
        logs = new_fetches["event_logs"]
        blocks_per_partition = settings.live_part_blocks
        hashes = new_fetches["chain_blocks"].selectExpr(
            "block_number", "explode(txs.tx_hash) as tx_hash"
        )
        transfers = logs.filter(versions.is_token_transfer(settings))
        if "held_transfers" in store:
            # An update reads the transfers several times; materialize to avoid rescanning the logs of all contracts.
            transfers = materialize(transfers)
        rows_by_table = {
            Table("held_hashes"): hashes.selectExpr("block_number", _HASH_FINGERPRINT),
            Table.by_block("held_blocks", blocks_per_partition): new_fetches[
                "chain_blocks"
            ],
            Table("held_receipts"): new_fetches["tx_receipts"],
            Table.by_block("held_transfers", blocks_per_partition): transfers,
            Table("held_log_keys"): logs.select(
                "block_hash", "log_index", "fetched_at"
            ),
        }
        self.tables = {table.name: table for table in rows_by_table}
        self.fresh = {table.name: df for table, df in rows_by_table.items()}

    def appends(self) -> list[Update]:
        """Return the new rows as append-only patches. Patches are compacted, so directories do not accumulate."""
        updates = []
        for name, table in self.tables.items():
            df = self.fresh[name]
            # A new table is written in full, so its partition list is not needed.
            partitions = table.parts_of(df) if name in self.store else []
            updates.append(
                self.store.amend(
                    table, df, df.select(df.columns[0]).limit(0), partitions
                )
            )
        return updates

    def update(self) -> Update:
        """Build the update that replaces the enriched rows of every affected block."""
        table = _enriched_table(self.settings)
        block_numbers, metrics = materialize_with_metrics(
            self._touched_blocks(), parts=F.collect_set(table.part()), n=F.count("*")
        )
        affected_blocks = lookup(block_numbers, metrics["n"], NUMBER_BYTES)
        blocks, transfers = (
            self._known(name, metrics["parts"]).join(
                affected_blocks, "block_number", "left_semi"
            )
            for name in ("held_blocks", "held_transfers")
        )
        # Read twice below. Without materializing, the join would also run once per branch of the new/staged union.
        transfers = materialize(transfers)
        receipts, competing_logs = run_together(
            self.store.spark,
            [
                lambda: versions.prefilter_receipts(
                    blocks, self._known("held_receipts")
                ),
                lambda: versions.prefilter_competing_logs(
                    transfers, self._known("held_log_keys")
                ),
            ],
        )
        current_blocks = versions.latest_per_block(allow_skew_split(blocks))
        logs = versions.filter_canonical_logs(
            versions.latest_logs(transfers, competing_logs), current_blocks
        )
        ledger = Ledger(
            ProvidedRecords(current_blocks, versions.latest_receipts(receipts), logs),
            self.settings,
        )
        return self.store.amend(
            table, ledger.enriched, affected_blocks, metrics["parts"]
        )

    def _known(self, name: str, partitions: list[int] | None = None) -> DataFrame:
        return self.store.merged(self.tables[name], self.fresh[name], partitions)

    def _touched_blocks(self) -> DataFrame:
        """Return the numbers of blocks that were just fetched, may have changed transfers, or have a new receipt."""
        new_rows = self.fresh
        hashes = self.store.read("held_hashes")
        staged_matches = run_together(
            self.store.spark,
            [
                lambda: prefilter(
                    hashes,
                    "hash_print",
                    new_rows["held_receipts"].selectExpr(_HASH_FINGERPRINT),
                ),
                lambda: prefilter(
                    self.store.read("held_transfers"),
                    "lower(block_hash)",
                    new_rows["held_log_keys"],
                ),
            ],
        )
        sources = [new_rows["held_blocks"], new_rows["held_transfers"], *staged_matches]
        return union_all(df.select("block_number") for df in sources).distinct()
