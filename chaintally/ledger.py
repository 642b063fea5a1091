"""Decoded DataFrames for a chain, built lazily from its latest records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators import analyses, decode, enrich, flows, tokens, versions
from chaintally.runtime import materialize, run_together
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.raw import RawFolder, RawTables


class Records(Protocol):
    """The latest undecoded records of a chain, from any source. Receipts include a `hash_key` column."""

    blocks: DataFrame
    receipts: DataFrame
    transfer_logs: DataFrame


@dataclass
class CollectedRecords:
    """The latest records in a collector's raw tables, within `settings.blocks`. Tables are loaded on first access."""

    raw: RawTables
    settings: Settings = DEFAULTS

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> CollectedRecords:
        return cls(RawFolder(spark, data_dir, settings.file_format), settings)

    @cached_property
    def block_fetches(self) -> DataFrame:
        return self.settings.blocks.select(self.raw["chain_blocks"])

    @cached_property
    def log_fetches(self) -> DataFrame:
        return self.raw["event_logs"]

    @cached_property
    def blocks(self) -> DataFrame:
        return versions.latest_per_block(self.block_fetches)

    @cached_property
    def headers(self) -> DataFrame:
        return versions.latest_per_block(versions.block_headers(self.block_fetches))

    @cached_property
    def receipts(self) -> DataFrame:
        raw_receipts = self.raw["tx_receipts"]
        if not self.settings.blocks.is_everything:
            raw_receipts = versions.prefilter_receipts(self.block_fetches, raw_receipts)
        return versions.latest_receipts(raw_receipts)

    @cached_property
    def transfer_logs(self) -> DataFrame:
        return self._current_logs(
            self.log_fetches.filter(versions.is_token_transfer(self.settings))
        )

    @cached_property
    def known_token_logs(self) -> DataFrame:
        """Like `transfer_logs`, but for every token in `token_contracts`."""
        return self._current_logs(
            tokens.filter_known_token_logs(
                self.log_fetches, self.raw["token_contracts"], self.settings
            )
        )

    def known_token_transfers(self) -> DataFrame:
        """Decode and scale the valid `known_token_logs`. In strict mode, raise if any log is invalid."""
        validated = decode.validate_logs(self.known_token_logs)
        if self.settings.strict:
            decode.raise_if_quarantined(decode.rejected_logs(validated))
        return tokens.scale_transfers(validated, self.raw["token_contracts"])

    def _current_logs(self, candidates: DataFrame) -> DataFrame:
        """Filter `candidates`, a subset of `log_fetches`, to the latest in-range logs, excluding reorged blocks."""
        log_versions = self.log_fetches
        if not self.settings.blocks.is_everything:
            candidates = self.settings.blocks.select(candidates)
            log_versions = versions.prefilter_competing_logs(candidates, log_versions)
        return versions.filter_canonical_logs(
            versions.latest_logs(candidates, log_versions), self.headers
        )


@dataclass(frozen=True)
class ProvidedRecords:
    """The latest records of a chain, supplied directly by a job."""

    blocks: DataFrame
    receipts: DataFrame
    transfer_logs: DataFrame


@dataclass
class Ledger:
    """Transactions, token transfers and derived datasets, each exposed as a lazy DataFrame.

    With `pinned`, transactions and logs are each validated once and materialized in the shared directory on first
    access. Use it for jobs that run several actions on them, such as writing a table and its quarantine table.

    With `settings.strict`, first accessing either dataset raises `InvalidRecordError` if it has an invalid record.
    """

    records: Records
    settings: Settings = DEFAULTS
    pinned: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        *,
        pinned: bool = False,
    ) -> Ledger:
        return cls(CollectedRecords.open(spark, data_dir, settings), settings, pinned)

    @cached_property
    def checked_transactions(self) -> DataFrame:
        validated = decode.validate_transactions(
            self.records.blocks, self.records.receipts, self.settings
        )
        return materialize(validated) if self.pinned else validated

    @cached_property
    def checked_logs(self) -> DataFrame:
        validated = decode.validate_logs(
            self.records.transfer_logs, self.settings.token_decimals
        )
        return materialize(validated) if self.pinned else validated

    @cached_property
    def transactions(self) -> DataFrame:
        return self.transactions_with()

    def transactions_with(self, *extra_columns: str) -> DataFrame:
        """Return `transactions` with additional columns from `checked_transactions`."""
        if self.settings.strict:
            decode.raise_if_quarantined(self.rejected_transactions())
        return decode.select_valid_transactions(
            self.checked_transactions, *extra_columns
        )

    @cached_property
    def token_transfers(self) -> DataFrame:
        if self.settings.strict:
            decode.raise_if_quarantined(self.rejected_logs())
        return decode.select_valid_transfers(self.checked_logs)

    @cached_property
    def both_sides(self) -> list[DataFrame]:
        """`transactions` and `token_transfers`, built concurrently."""
        return self._side_by_side(
            lambda: self.transactions, lambda: self.token_transfers
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enriched(*self.both_sides, self.settings)

    @cached_property
    def token_rows(self) -> DataFrame:
        return enrich.inner_join_transfers(*self.both_sides, self.settings)

    @cached_property
    def non_token_rows(self) -> DataFrame:
        return enrich.anti_join_transfers(*self.both_sides, self.settings)

    @cached_property
    def flows(self) -> DataFrame:
        return flows.payment_flows(self.transactions, self.token_rows)

    def views(self) -> dict[str, DataFrame]:
        """Return the five views for reports and ad hoc SQL. Eagerly materializes `enriched` so its join runs once."""
        derived = build_views(materialize(self.enriched), self.settings)
        return {
            "transactions": self.transactions,
            "token_transfers": self.token_transfers,
            **derived,
        }

    def register_views(self) -> dict[str, DataFrame]:
        """Register `views` as temporary views, replacing any with the same names, and return them."""
        views = self.views()
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    def rejected_transactions(self) -> DataFrame:
        """Return invalid blocks and transactions with their rejection reason and raw fields."""
        return decode.rejected_transactions(self.checked_transactions)

    def rejected_logs(self) -> DataFrame:
        """Return invalid transfer logs with their rejection reason and raw fields."""
        return decode.rejected_logs(self.checked_logs)

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the rejected transactions and logs, keyed by table name."""
        builders = {
            "rejected_transactions": self.rejected_transactions,
            "rejected_logs": self.rejected_logs,
        }
        return dict(zip(builders, self._side_by_side(*builders.values())))

    def _side_by_side(self, *tasks: Callable[[], Any]) -> list:
        return run_together(self.records.blocks.sparkSession, tasks)


def build_views(enriched: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Return `enriched` and the two views derived from it, keyed by view name."""
    return {
        "enriched": enriched,
        "token_rows": enriched.filter("log_value_usdt is not null"),
        "block_times": analyses.compute_block_intervals(
            enriched.selectExpr("block_number", "unix_timestamp timestamp"), settings
        ),
    }
