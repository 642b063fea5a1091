"""Schemas and a reader for the raw tables written by a collector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The first four tables hold one row per fetch, so a record can appear in several versions.
SCHEMAS = {
    "chain_blocks": """
        block_number bigint, block_hash string, block_time string,
        txs array<struct<
            tx_hash: string, from_address: string, to_address: string, value_wei: string, gas_price: string>>,
        fetched_at timestamp_ltz""",
    "tx_receipts": "tx_hash string, block_number bigint, gas_used string, tx_status string, fetched_at timestamp_ltz",
    "event_logs": """
        contract_address string, topics array<string>, payload string, block_number bigint,
        tx_hash string, block_hash string, log_index bigint, fetched_at timestamp_ltz""",
    "node_replies": """
        request_id bigint, rpc_method string, block_number bigint, reply_body string, fetched_at timestamp_ltz""",
    "address_tags": "address string, address_kind string",
    "token_contracts": "contract_address string, symbol string, token_decimals int",
    "watchlist": "address string",
    "exchange_wallets": "address string, exchange_name string",
    "tx_reviews": "tx_hash string, verdict string",
}

# Key columns that identify a fetch. Rows with the same key are duplicates.
FETCH_KEYS = {
    "chain_blocks": ["block_number", "fetched_at"],
    "tx_receipts": ["tx_hash", "fetched_at"],
    "event_logs": ["block_hash", "log_index", "fetched_at"],
}
FETCH_TABLES = tuple(FETCH_KEYS)

# Malformed JSON indicates a corrupt file rather than an invalid record, so fail instead of reading nulls.
READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


@dataclass(frozen=True)
class RawFolder:
    """A directory containing each raw table as a file or subdirectory named `<table>.<format>`.

    Index it by table name. Code that takes a `RawFolder` also accepts a plain dict of DataFrames.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.file_format}"

    def __getitem__(self, table: str) -> DataFrame:
        options = READ_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.path(table), self.file_format, SCHEMAS[table], **options
        )


RawTables = RawFolder | dict[str, DataFrame]
