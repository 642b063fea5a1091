"""Streaming jobs that read the raw tables and incrementally maintain a table in `out_dir`.

Each job processes the available input in about `batches` micro-batches and then returns the maintained
table. Rerunning with the same `out_dir` resumes where the last run stopped. If `every` is set to a trigger
interval such as "12 seconds", the job runs continuously instead. Each job needs its own `out_dir`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators import reporting
from chaintally.runtime import run_together
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.raw import RawFolder
from chaintally.sources.store import Store
from chaintally.streaming import maintenance, monitors, report, tables
from chaintally.streaming.feed import open_feed


class _StreamRun:
    """Source, sink and trigger configuration for one run of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        batches: int,
        every: str | None,
        settings: Settings,
    ) -> None:
        if settings.strict or not settings.blocks.is_everything:
            raise ValueError(
                "a stream follows all blocks and never stops at an invalid record"
            )
        self.raw = RawFolder(spark, data_dir, settings.file_format)
        self.store = Store(spark, out_dir, settings.keep_versions)
        # A long-running job reads all new files in each micro-batch; otherwise it might never catch up.
        self.batches = 1 if every else batches
        self.every = every

    def feeds(self, *table_names: str) -> list[DataFrame]:
        work_dir = f"{self.store.root}/_feed"
        open_actions = [
            partial(open_feed, self.raw, name, work_dir, self.batches)
            for name in table_names
        ]
        return run_together(self.raw.spark, open_actions)

    def maintain(self, job: maintenance.MaintenanceStream) -> Store:
        return job.run(self.store, self.every)


def stream_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain `transactions` from incoming blocks and receipts, including late and corrected records."""
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    blocks, receipts = run.feeds("chain_blocks", "tx_receipts")
    return run.maintain(tables.maintain_transactions(blocks, receipts, settings)).read(
        "transactions"
    )


def stream_token_transfers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain `token_transfers` from incoming logs and blocks, retracting transfers from replaced blocks."""
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    blocks, logs = run.feeds("chain_blocks", "event_logs")
    return run.maintain(tables.maintain_token_transfers(blocks, logs, settings)).read(
        "token_transfers"
    )


def stream_token_net_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    address_parts: int = tables.ADDRESS_PARTITIONS,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain per-address totals in `token_totals` from incoming logs; `chain_blocks` must be complete.

    The table has `address_parts` partitions, and each micro-batch writes only the addresses that changed.
    """
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    (logs,) = run.feeds("event_logs")
    job = tables.maintain_net_flows(
        run.raw["chain_blocks"], logs, settings, address_parts
    )
    return run.maintain(job).read("token_totals")


def stream_latest_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_blocks: int = 10,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh all 18 analyses of the latest blocks as the chain head advances, and return the final control totals."""
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    feeds = run.feeds("chain_blocks", "tx_receipts", "event_logs")
    store = run.maintain(
        report.maintain_latest_report(
            *feeds, run.raw["watchlist"], window_blocks, settings
        )
    )
    return reporting.compute_control_totals(
        {name: store.read(name) for name in reporting.ANALYSES}
    )


def stream_slow_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain `slow_block_alerts`, updating or retracting alerts when a block arrives late or is replaced."""
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    (blocks,) = run.feeds("chain_blocks")
    return run.maintain(monitors.maintain_slow_block_alerts(blocks, settings)).read(
        "slow_block_alerts"
    )


def stream_activity_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain transaction counts over sliding five-minute windows of block time in `activity_windows`."""
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    (blocks,) = run.feeds("chain_blocks")
    return run.maintain(monitors.maintain_activity_windows(blocks)).read(
        "activity_windows"
    )


def stream_overdue_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain `overdue_receipts`: transactions whose receipt took over ten minutes or is still missing."""
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    blocks, receipts = run.feeds("chain_blocks", "tx_receipts")
    return run.maintain(monitors.maintain_overdue_receipts(blocks, receipts)).read(
        "overdue_receipts"
    )


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = 3,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append one alert to the `watchlist_alerts` Parquet sink when a fetch first matches a watchlisted address."""
    run = _StreamRun(spark, data_dir, out_dir, batches, every, settings)
    blocks, logs = run.feeds("chain_blocks", "event_logs")
    alerts = monitors.watchlist_alerts(blocks, logs, run.raw["watchlist"], settings)
    output_path = f"{run.store.root}/watchlist_alerts"
    writer = alerts.writeStream.format("parquet").option("path", output_path)
    maintenance.await_termination(
        maintenance.start(spark, writer, run.store.root, every)
    )
    return spark.read.schema(alerts.schema).parquet(output_path)
