"""Jobs that deduplicate raw fetches into landing tables with the current version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.ledger import CollectedRecords
from chaintally.operators import versions
from chaintally.operators.joins import prefilter
from chaintally.runtime import materialize
from chaintally.settings import DEFAULTS, BlockRange, Settings
from chaintally.sources.raw import RawFolder
from chaintally.sources.store import PartitionWrite, Store, Table


def write_blocks(
    store: Store,
    tables: dict[str, DataFrame],
    settings: Settings,
    *extra_writes: PartitionWrite,
) -> None:
    """Overwrite the `settings.blocks` range in each of `tables` and apply `extra_writes` in a single commit."""
    writes = [
        store.replace_blocks(
            Table.by_block(name, settings.part_blocks), df, settings.blocks
        )
        for name, df in tables.items()
    ]
    store.commit(*writes, *extra_writes)


def current_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the current version of each block with its transactions, and return the headers."""
    store = Store(spark, out_dir)
    blocks = versions.decode_current_blocks(
        CollectedRecords.open(spark, data_dir, settings).block_fetches
    )
    write_blocks(store, {"current_blocks": blocks}, settings)
    return store.read_blocks("current_blocks", settings.blocks).drop("txs")


def current_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the current receipt of each transaction, with gas and status decoded.

    A block range filters on the current receipt's block number. That number can change or be null between
    fetches, so a run over a range upserts by transaction hash and preserves all other rows.
    """
    store = Store(spark, out_dir)
    table = Table("current_receipts")
    block_range = settings.blocks
    fetches = RawFolder(spark, data_dir, settings.file_format)["tx_receipts"]
    if block_range.is_everything:
        store.commit(PartitionWrite(table, versions.decode_latest_receipts(fetches)))
    else:
        receipts = materialize(
            versions.decode_latest_receipts(
                prefilter(fetches, "lower(tx_hash)", block_range.select(fetches))
            )
        )
        store.commit(
            store.amend(table, receipts, receipts.select("tx_hash"), parts=[0])
        )
    return block_range.select(store.read(table.name))


def current_transfer_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the current logs for one contract and event, lowercased but not decoded, excluding reorged blocks."""
    logs = CollectedRecords.open(spark, data_dir, settings).transfer_logs.select(
        "block_number",
        "block_hash",
        "log_index",
        F.lower("tx_hash").alias("tx_hash"),
        F.transform("topics", F.lower).alias("topics"),
        F.lower("payload").alias("payload"),
    )
    store = Store(spark, out_dir)
    write_blocks(store, {"current_transfer_logs": logs}, settings)
    return store.read_blocks("current_transfer_logs", settings.blocks)


def latest_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    window_blocks: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the raw transactions of the latest `window_blocks` block numbers, including invalid ones."""
    fetches = CollectedRecords.open(spark, data_dir, settings).block_fetches
    window = BlockRange.ending_at(versions.get_chain_head(fetches), window_blocks)
    blocks = versions.latest_per_block(window.select(fetches))
    return blocks.selectExpr("*", "posexplode(txs) as (position, tx)").selectExpr(
        "block_number",
        f"{window.last} - block_number as depth",
        "bigint(position) as position",
        "block_time",
        "tx.*",
    )
