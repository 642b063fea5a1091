"""Maintain the latest blocks, receipts and transfer logs from a stream, organized by block."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.functions.buckets import bucket_number
from chaintally.operators import versions
from chaintally.operators.joins import materialize_block_numbers
from chaintally.runtime import materialize
from chaintally.settings import Settings
from chaintally.sources.store import Store, Table, Update
from chaintally.streaming.maintenance import Batch, aggregate_and_route, tag_changes

LOG_KEY = ["block_hash", "log_index"]


def live_table(name: str, settings: Settings) -> Table:
    return Table.by_block(name, settings.live_part_blocks)


def _partition_id(block_number: str, settings: Settings) -> Column:
    return bucket_number(block_number, settings.live_part_blocks)


def block_changes(fetches: DataFrame, settings: Settings) -> DataFrame:
    """Tag block fetches as changes. No state is needed because all versions of a block share a partition."""
    return tag_changes(fetches, "block", _partition_id("block_number", settings))


def receipt_changes(
    block_fetches: DataFrame, receipt_fetches: DataFrame, settings: Settings
) -> DataFrame:
    """Route a transaction's latest receipt to every block containing it, whenever a block or receipt arrives."""
    block_tx_hashes = block_fetches.selectExpr(
        "block_number as home", "explode(txs.tx_hash) as text"
    )
    events = block_tx_hashes.selectExpr("home", "lower(text) as tx_hash").unionByName(
        versions.receipt_versions(receipt_fetches, "gas_used", "tx_status"),
        allowMissingColumns=True,
    )
    matched_df = aggregate_and_route(
        events, ["tx_hash"], F.min("version").alias("version")
    ).filter("version is not null")
    receipts = matched_df.selectExpr(
        "home as block_number", "tx_hash", "version.gas_used", "version.tx_status"
    )
    return tag_changes(receipts, "receipt", _partition_id("block_number", settings))


def log_changes(fetches: DataFrame, settings: Settings) -> DataFrame:
    """Route a log's latest version to every block where it has ever appeared as a transfer of the configured token.

    A fetch with a different contract or event can still supersede a transfer, so it is also kept in state,
    as a tombstone with a null `version.log`.
    """
    payload = F.when(
        versions.is_token_transfer(settings), F.struct(*versions.LOG_FIELDS)
    )
    events = fetches.withColumn("log", payload).select(
        F.expr(
            f"struct({versions.NEWEST_FIRST}, block_hash as spelling, log) as version"
        ),
        F.lower("block_hash").alias("block_hash"),
        "log_index",
        F.col("log.block_number").alias("home"),
    )
    return tag_changes(
        aggregate_and_route(events, LOG_KEY, F.min("version").alias("version")),
        "log",
        _partition_id("home", settings),
    )


def changed_transfer_logs(batch: Batch) -> DataFrame:
    """Return one row for each changed log whose latest version is a transfer of the configured token."""
    current_logs = batch.of("log").filter("home = version.log.block_number")
    return current_logs.selectExpr("block_hash", "version.log.*")


@dataclass
class LiveRecords:
    """The current records of the blocks affected by a batch: stored records merged with the batch's changes.

    Reading a record type appends its changes to `updates`, to be committed together with the derived tables.
    """

    store: Store
    batch: Batch
    settings: Settings
    updates: list[Update] = field(default_factory=list)

    @cached_property
    def touched(self) -> DataFrame:
        """The `block_number` of each block that was fetched, or whose receipts or logs changed."""
        block_columns = {
            "block": "block.block_number",
            "receipt": "receipt.block_number",
            "log": "log.home",
        }
        block_number = F.coalesce(
            *(
                column
                for record_type, column in block_columns.items()
                if record_type in self.batch.rows.columns
            )
        )
        return materialize_block_numbers(
            self.batch.rows.select(block_number.alias("block_number"))
        )

    def amend(self, name: str, df: DataFrame, keys: DataFrame | None = None) -> Update:
        """Build an upsert that replaces the rows matching `keys` (by default, all affected blocks) with `df`."""
        keys = self.touched if keys is None else keys
        return self.store.amend(
            live_table(name, self.settings), df, keys, self.batch.parts
        )

    def _held(
        self, name: str, incoming_df: DataFrame, changed_keys: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return `incoming_df` plus the affected blocks' stored rows not in `changed_keys`, and the keys to replace.

        Partitions and patches are scanned once and the matches materialized, without shuffling any other rows.
        Most changed keys are inserts that replace nothing, so they are omitted from the returned keys.
        """
        incoming_df = incoming_df.filter("block_number is not null")
        if name not in self.store:
            return incoming_df, changed_keys
        stored_df = self.store.read(name, self.batch.parts).join(
            self.touched, "block_number", "left_semi"
        )
        if changed_keys is None:
            return incoming_df.unionByName(materialize(stored_df)), None
        stored_df = materialize(
            stored_df.join(
                changed_keys.withColumn("replaced", F.lit(True)),
                changed_keys.columns,
                "left",
            )
        )
        unchanged_df = stored_df.filter("replaced is null").drop("replaced")
        return incoming_df.unionByName(unchanged_df), stored_df.filter(
            "replaced"
        ).select(*changed_keys.columns)

    @cached_property
    def blocks(self) -> DataFrame:
        fetches, _ = self._held("held_blocks", self.batch.of("block"))
        latest_blocks = versions.drop_superseded_fetches(fetches)
        self.updates.append(self.amend("held_blocks", latest_blocks))
        return latest_blocks

    @cached_property
    def receipts(self) -> DataFrame:
        incoming_df = self.batch.of("receipt")
        merged_df, replaced_keys = self._held(
            "held_receipts", incoming_df, incoming_df.select("block_number", "tx_hash")
        )
        self.updates.append(self.amend("held_receipts", incoming_df, replaced_keys))
        return versions.with_hash_key(merged_df.drop("block_number")).dropDuplicates(
            ["hash_key"]
        )

    @cached_property
    def transfer_logs(self) -> DataFrame:
        incoming_df = changed_transfer_logs(self.batch)
        merged_df, replaced_keys = self._held(
            "held_logs", incoming_df, self.batch.of("log").select(*LOG_KEY)
        )
        self.updates.append(self.amend("held_logs", incoming_df, replaced_keys))
        return versions.filter_canonical_logs(merged_df, self.blocks)
