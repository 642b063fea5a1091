"""Deduplicate repeated fetches to the current version of each block, receipt and log.

The current version is the most recently fetched one, even if it is malformed. Blocks and receipts are deduplicated
by aggregation, so partial aggregation leaves one row per key and task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.functions.hextext import hash_to_bytes, parse_uint32
from chaintally.operators.joins import (
    materialize_block_numbers,
    prefilter,
    allow_skew_split,
)
from chaintally.settings import Settings

LOG_FIELDS = (
    "block_number",
    "log_index",
    "contract_address",
    "tx_hash",
    "topics",
    "payload",
)

_RUN_BITS = 4

# As the first field of a struct this makes `min` pick the latest fetch, and later fields break ties.
NEWEST_FIRST = "-unix_micros(fetched_at) as age"


def get_chain_head(blocks: DataFrame) -> int | None:
    """Return the highest block number, or None if there are no blocks."""
    return blocks.agg(F.max("block_number")).first()[0]


def latest_per_block(fetches: DataFrame) -> DataFrame:
    """Return the full row with the latest `fetched_at` for each `block_number`.

    Selecting `block_number` from the aggregated struct has the same effect as `joins.allow_skew_split`.
    """
    latest = fetches.groupBy("block_number").agg(
        F.expr("max_by(struct(*), fetched_at) as version")
    )
    return latest.selectExpr("version.*")


def drop_superseded_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate like `latest_per_block`, but count fetches first so that only refetched blocks are shuffled."""
    refetched_numbers = materialize_block_numbers(
        fetches.groupBy("block_number").count().filter("count > 1")
    ).toDF("refetched")
    is_refetched = F.expr("block_number <=> refetched")
    refetched, fetched_once = (
        fetches.join(refetched_numbers, is_refetched, how)
        for how in ("left_semi", "left_anti")
    )
    return fetched_once.unionByName(latest_per_block(refetched))


def block_summaries(blocks: DataFrame) -> DataFrame:
    """Return each fetch's decoded time and transaction count, null if malformed. Reads only one field of `txs`."""
    return blocks.select(
        "block_number",
        parse_uint32("block_time").alias("unix_timestamp"),
        F.expr("bigint(array_size(txs.gas_price)) as n_transactions"),
        "fetched_at",
    )


def block_headers(blocks: DataFrame) -> DataFrame:
    """Select the header columns of each block fetch, omitting its transactions."""
    return blocks.selectExpr("block_number", "block_hash", "block_time", "fetched_at")


def decode_current_blocks(blocks: DataFrame) -> DataFrame:
    """Return the current version of each block with its transactions, decoded header and fetch count."""
    by_block = blocks.groupBy("block_number")
    latest = by_block.agg(
        F.expr("max_by(struct(block_hash, block_time, txs), fetched_at) as version")
    )
    fetch_stats = by_block.agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count_distinct("fetched_at").alias("n_fetches"),
    )
    return latest.join(fetch_stats, "block_number").select(
        "block_number",
        F.lower("version.block_hash").alias("block_hash"),
        parse_uint32("version.block_time").alias("unix_timestamp"),
        F.array_size("version.txs").cast("bigint").alias("n_transactions"),
        "fetched_at",
        "n_fetches",
        "version.txs",
    )


def receipt_versions(receipts: DataFrame, *fields: str) -> DataFrame:
    """Pack each fetch's `fields` into a `version` struct keyed by `tx_hash`. The current version sorts first."""
    version_sql = f"struct({NEWEST_FIRST}, tx_hash as spelling, {', '.join(fields)})"
    return receipts.selectExpr(f"{version_sql} as version", "lower(tx_hash) as tx_hash")


def with_hash_key(receipts: DataFrame) -> DataFrame:
    """Add `hash_key`, the binary key for joining to transactions, and drop receipts with a malformed `tx_hash`."""
    return receipts.withColumn("hash_key", hash_to_bytes("tx_hash")).filter(
        "hash_key is not null"
    )


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the latest undecoded gas and status per `hash_key`. The join with transactions reuses this shuffle."""
    return _select_latest_versions(
        with_hash_key(receipt_versions(receipts, "gas_used", "tx_status")), "hash_key"
    )


def _select_latest_versions(fetches: DataFrame, key: str) -> DataFrame:
    latest = fetches.groupBy(key).agg(F.expr("min(version) as version"))
    return latest.selectExpr(key, "version.*").drop("age", "spelling")


def decode_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the latest receipt per lowercase hash, with gas and status decoded. Malformed values become null."""
    fetches = receipt_versions(
        receipts, "block_number", "gas_used", "tx_status", "fetched_at"
    )
    return _select_latest_versions(fetches, "tx_hash").select(
        "tx_hash",
        "block_number",
        parse_uint32("gas_used").alias("gas_used"),
        F.expr(
            "case lower(tx_status) when '0x1' then true when '0x0' then false end as succeeded"
        ),
        "fetched_at",
    )


def has_transfer_topic(settings: Settings) -> Column:
    """Return a predicate matching raw logs that are transfer events of any contract."""
    return F.expr("lower(get(topics, 0))") == settings.transfer_topic.lower()


def is_token_transfer(settings: Settings) -> Column:
    """Return a predicate matching raw logs that are transfer events of the tracked token."""
    return (
        F.expr("lower(contract_address)") == settings.token_contract.lower()
    ) & has_transfer_topic(settings)


def latest_logs(candidates: DataFrame, all_fetches: DataFrame) -> DataFrame:
    """Return the distinct, undecoded logs in `candidates` that are not superseded by a row in `all_fetches`.

    A later fetch supersedes a log even if its contract, event or block number differs, so all fetches are checked.
    Only their keys and fetch times are read, and these are pre-aggregated before the shuffle to one row per bucket
    of consecutive log indexes, holding the latest fetch time of each. Deduplication reuses the join's partitioning.
    """
    bucket_exprs = (
        f"shiftright(log_index, {_RUN_BITS}) as run",
        f"int(log_index & {2**_RUN_BITS - 1}) as slot",
        "fetched_at",
    )
    slots_sql = ", ".join(
        f"max(if(slot = {slot}, fetched_at, null))" for slot in range(2**_RUN_BITS)
    )
    latest_fetch_times = (
        all_fetches.selectExpr("block_hash as rival_spelling", *bucket_exprs)
        .groupBy("rival_spelling", "run")
        .agg(
            F.expr("lower(rival_spelling) as block_hash"),
            F.expr(f"array({slots_sql}) as last_fetches"),
        )
    )
    logs = candidates.selectExpr(
        "lower(block_hash) as block_hash",
        "block_hash as spelling",
        *LOG_FIELDS,
        *bucket_exprs,
    )
    is_superseded = F.expr(
        """log.block_hash = rival.block_hash and log.run = rival.run
           and (last_fetches[slot] > fetched_at or last_fetches[slot] = fetched_at and rival_spelling < spelling)"""
    )
    current_logs = logs.alias("log").join(
        latest_fetch_times.alias("rival"), is_superseded, "left_anti"
    )
    return current_logs.distinct().selectExpr("block_hash", *LOG_FIELDS)


def filter_canonical_logs(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Drop logs from replaced blocks, and add `block_time` and `has_block` to the remaining logs."""
    current_headers = headers.selectExpr(
        "block_number", "lower(block_hash) as current_hash", "block_time"
    )
    canonical = logs.join(current_headers, "block_number", "left").filter(
        "current_hash is null or current_hash = block_hash"
    )
    return allow_skew_split(
        canonical.selectExpr(
            "* except (current_hash)", "current_hash is not null as has_block"
        )
    )


def prefilter_receipts(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Keep receipt fetches that may belong to `blocks`. Matches only on hash, as their block number may be stale."""
    return prefilter(
        receipts, "lower(tx_hash)", blocks.selectExpr("explode(txs.tx_hash) as tx_hash")
    )


def prefilter_competing_logs(candidates: DataFrame, logs: DataFrame) -> DataFrame:
    """Keep log fetches that may supersede a row in `candidates`. Matches only on block hash, not block number."""
    return prefilter(logs, "lower(block_hash)", candidates)
