"""Builders for small test chains. All addresses, hashes, RPC responses and malformed fields are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chaintally.settings import DEFAULT_TOKEN, TRANSFER_TOPIC, ZERO_ADDRESS

ETH, GWEI = 10**18, 10**9

# 02:30:00 in Madrid on 27 October 2024, half an hour before daylight saving time ends.
BASE_EPOCH_SECONDS = 1_729_989_000
OTHER_TOPIC = "0x" + "1" * 64

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_TX_FIELDS = ("tx_hash", "from_address", "to_address", "value_wei", "gas_price")
ARROW_SCHEMAS = {
    "chain_blocks": {
        "block_number": _LONG,
        "block_hash": _TEXT,
        "block_time": _TEXT,
        "txs": pa.list_(pa.struct(dict.fromkeys(_TX_FIELDS, _TEXT))),
        "fetched_at": _INSTANT,
    },
    "tx_receipts": {
        "tx_hash": _TEXT,
        "block_number": _LONG,
        "gas_used": _TEXT,
        "tx_status": _TEXT,
        "fetched_at": _INSTANT,
    },
    "event_logs": {
        "contract_address": _TEXT,
        "topics": pa.list_(_TEXT),
        "payload": _TEXT,
        "block_number": _LONG,
        "tx_hash": _TEXT,
        "block_hash": _TEXT,
        "log_index": _LONG,
        "fetched_at": _INSTANT,
    },
    "node_replies": {
        "request_id": _LONG,
        "rpc_method": _TEXT,
        "block_number": _LONG,
        "reply_body": _TEXT,
        "fetched_at": _INSTANT,
    },
    "address_tags": {"address": _TEXT, "address_kind": _TEXT},
    "token_contracts": {
        "contract_address": _TEXT,
        "symbol": _TEXT,
        "token_decimals": pa.int32(),
    },
    "watchlist": {"address": _TEXT},
    "exchange_wallets": {"address": _TEXT, "exchange_name": _TEXT},
    "tx_reviews": {"tx_hash": _TEXT, "verdict": _TEXT},
}


def address(number: int) -> str:
    return f"0xabcdef{number:034x}"


def tx_hash(number: int) -> str:
    return f"0xfe{number:062x}"


def block_hash(number: int, version: int = 0) -> str:
    return "0x" + hashlib.sha256(f"{number}/{version}".encode()).hexdigest()


def address_topic(hex_address: str) -> str:
    return "0x" + hex_address[2:].rjust(64, "0")


def uppercase_hex(text: str) -> str:
    return "0x" + text[2:].upper()


def timestamp_at(seconds: float) -> datetime:
    return datetime.fromtimestamp(BASE_EPOCH_SECONDS, UTC) + timedelta(seconds=seconds)


def transaction(
    number: int,
    sender: str,
    receiver: str | None,
    value_wei: int = 0,
    gas_price: int = GWEI,
) -> dict:
    return dict(
        zip(
            _TX_FIELDS,
            (tx_hash(number), sender, receiver, hex(value_wei), hex(gas_price)),
        )
    )


def rpc_response(result: object) -> str:
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})


def block_result(block: dict) -> dict:
    rpc_fields = ("hash", "from", "to", "value", "gasPrice")
    txs = block["txs"] and [
        tx and dict(zip(rpc_fields, tx.values())) for tx in block["txs"]
    ]
    return {
        "hash": block["block_hash"],
        "timestamp": block["block_time"],
        "transactions": txs,
    }


def receipt_result(receipt: dict) -> dict:
    return {
        "transactionHash": receipt["tx_hash"],
        "gasUsed": receipt["gas_used"],
        "status": receipt["tx_status"],
    }


def log_result(log: dict) -> dict:
    field_map = {
        "address": "contract_address",
        "topics": "topics",
        "data": "payload",
        "transactionHash": "tx_hash",
    }
    return {field: log[column] for field, column in field_map.items()} | {
        "blockNumber": hex(log["block_number"])
    }


class ChainBuilder:
    """Builds raw tables. `at` is a row's fetch time as an offset in seconds; extra keywords override its fields."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, row: dict) -> dict:
        self.tables[table].append(row)
        return row

    def block(
        self, number: int, timestamp: int, txs: list | None, at: float = 0, **overrides
    ) -> dict:
        row = {
            "block_number": number,
            "block_hash": block_hash(number),
            "block_time": hex(timestamp),
            "txs": txs,
        }
        return self.add(
            "chain_blocks", row | {"fetched_at": timestamp_at(at)} | overrides
        )

    def receipt(
        self, number: int, gas: int = 21_000, at: float = 0, **overrides
    ) -> dict:
        row = {
            "tx_hash": tx_hash(number),
            "block_number": None,
            "gas_used": hex(gas),
            "tx_status": "0x1",
        }
        return self.add(
            "tx_receipts", row | {"fetched_at": timestamp_at(at)} | overrides
        )

    def transfer(
        self,
        block: int,
        tx: int,
        sender: str,
        receiver: str,
        units: int,
        at: float = 0,
        **overrides,
    ) -> dict:
        row = {
            "contract_address": DEFAULT_TOKEN,
            "topics": [TRANSFER_TOPIC, address_topic(sender), address_topic(receiver)],
            "payload": f"0x{units:064x}",
            "block_number": block,
            "tx_hash": tx_hash(tx),
            "block_hash": block_hash(block),
            "log_index": len(self.tables["event_logs"]),
        }
        return self.add(
            "event_logs", row | {"fetched_at": timestamp_at(at)} | overrides
        )

    def reply(self, method: str, block: int, body: str | None) -> dict:
        row = {
            "request_id": len(self.tables["node_replies"]),
            "rpc_method": method,
            "block_number": block,
        }
        return self.add(
            "node_replies", row | {"reply_body": body, "fetched_at": timestamp_at(0)}
        )

    def watch(self, *entries: str | None) -> None:
        self.tables["watchlist"] += [{"address": entry} for entry in entries]

    def arrow(self, table: str) -> pa.Table:
        return pa.Table.from_pylist(self.tables[table], pa.schema(ARROW_SCHEMAS[table]))

    def write(self, folder: Path) -> str:
        """Write each table as a single Parquet file."""
        folder.mkdir(exist_ok=True)
        for table in ARROW_SCHEMAS:
            pq.write_table(self.arrow(table), folder / f"{table}.parquet")
        return str(folder)

    def deliver(self, folder: Path) -> str:
        """Atomically add one Parquet file to each table's directory, simulating incremental ingestion."""
        for table in ARROW_SCHEMAS:
            directory = folder / f"{table}.parquet"
            directory.mkdir(parents=True, exist_ok=True)
            pq.write_table(self.arrow(table), directory / ".unfinished")
            (directory / ".unfinished").rename(
                directory / f"{len(list(directory.iterdir()))}.parquet"
            )
        return str(folder)

    def shuffled_into(self, n_batches: int, seed: int = 1) -> list[ChainBuilder]:
        """Randomly batch fetched rows to simulate out-of-order arrival. Lookup tables go in the first batch."""
        rng = random.Random(seed)
        batches = [ChainBuilder() for _ in range(n_batches)]
        for table, rows in self.tables.items():
            for row in rows:
                (rng.choice(batches) if "fetched_at" in row else batches[0]).add(
                    table, row
                )
        return batches


A = address(10)
B = address(11)
C = address(12)
MIXER = address(1)


def worked_example() -> ChainBuilder:
    """Build seven transactions in five blocks spanning a DST transition, small enough to verify by hand."""
    chain = ChainBuilder()
    token = DEFAULT_TOKEN
    zero = ZERO_ADDRESS
    blocks = {
        0: [
            transaction(1, A, B, 1005 * 10**15, 10 * GWEI),
            transaction(2, A, token, 0, 20 * GWEI),
        ],
        12: [
            transaction(3, B, None, 0, 10 * GWEI),
            transaction(4, uppercase_hex(MIXER), B, 20 * ETH, 30 * GWEI),
        ],
        24: [],
        36: [
            transaction(5, C, MIXER, 4 * 10**15, 10 * GWEI),
            transaction(6, C, None, 0, 10 * GWEI),
        ],
        3600: [transaction(7, B, token, 0, 10 * GWEI)],
    }
    for number, (seconds, txs) in enumerate(blocks.items(), start=100):
        chain.block(number, BASE_EPOCH_SECONDS + seconds, txs)
    for number, gas in enumerate(
        [21_000, 60_000, 500_000, 21_000, 21_000, 400_000, 50_000], start=1
    ):
        chain.receipt(number, gas)
    chain.transfer(100, 2, A, B, 125_000)
    chain.transfer(100, 2, A, B, 135_000)
    chain.transfer(100, 2, A, zero, 5_000_000)
    chain.transfer(104, 7, zero, zero, 0)
    chain.transfer(100, 1, A, B, 1, contract_address=C)
    chain.transfer(104, 7, B, A, 1, topics=[OTHER_TOPIC])
    chain.transfer(101, 9, A, C, 1_000_000)
    chain.watch(MIXER)
    return chain


_OTHER_TOKENS = {
    address(900 + i): decimals
    for i, decimals in enumerate([0, 1, 2, 3, 18, 38, 39, -1, None])
}
_WEI = [
    0,
    0,
    1,
    ETH,
    ETH,
    ETH,
    1005 * 10**15,
    2 * ETH,
    2**64,
    123_456_789_012_345_678_901_234,
]
_UNITS = [
    0,
    4_999,
    5_000,
    15_000,
    125_000,
    135_000,
    *[95 * 10**6, 10**8, 10**8] * 3,
    94_990_000,
    2**64 + 5_000,
]
_BAD_QUANTITIES = [
    None,
    "",
    "12",
    "0xzz",
    "0x1\n",
    " 0x1",
    "0x-1",
    "0x１",
    hex(10**38),
    hex(2**256 - 1),
]
