"""Validate current raw records and decode them into typed rows.

Validation keeps every record and adds a `reason` column, which is null for valid records. The typed table and
the quarantine table are both derived from that result, so each record lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import parse_coin_amount, parse_token_amount
from chaintally.functions.hextext import (
    hex_to_decimal_string,
    normalize_hash,
    hash_to_bytes,
    is_address,
    is_amount,
    is_hash,
    parse_uint32,
    topic_to_address,
)
from chaintally.functions.rows import explode_variants_sql
from chaintally.settings import DEFAULTS, Settings

TRANSACTION_COLUMNS = (
    "block_number",
    "timestamp",
    "from_address",
    "to_address",
    "value",
    "transaction_hash",
    "gas_price",
    "gas_used",
    "gas_fee",
)
TRANSFER_COLUMNS = (
    "block_number",
    "timestamp",
    "from_address",
    "to_address",
    "value_usdt",
    "transaction_hash",
)
QUARANTINE_COLUMNS = (
    "entity",
    "block_number",
    "position",
    "tx_hash",
    "reason",
    "raw_fields",
)


class InvalidRecordError(ValueError):
    """Raised for an invalid record in strict mode. The message includes its block number and hash, if any."""


def validate_transactions(
    blocks: DataFrame, receipts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode each transaction in the current `blocks`, join it to its current receipt and validate it.

    Fields are validated and decoded before the join, so a query shuffles only the typed columns it uses.
    A malformed block with no transactions produces one row with a null `position`.
    """
    fields_ok = (
        is_hash("tx.tx_hash")
        & is_address("tx.from_address")
        & (F.expr("tx.to_address is null") | is_address("tx.to_address"))
        & is_amount("tx.value_wei")
        & is_amount("tx.gas_price")
    )
    parsed_blocks = blocks.withColumn("timestamp", parse_uint32("block_time"))
    parsed_blocks = parsed_blocks.filter(
        "timestamp is null or not array_size(txs) <=> 0"
    )
    txs = parsed_blocks.selectExpr(
        "block_number",
        "block_time",
        "timestamp",
        "posexplode_outer(txs) as (position, tx)",
    )
    txs = txs.withColumns(
        {
            "fields_ok": fields_ok,
            # Give malformed hashes unique join keys that match no receipt, to avoid skew on null keys.
            "hash_key": F.coalesce(
                hash_to_bytes("tx.tx_hash"),
                F.expr("binary(concat_ws(':', block_number, position))"),
            ),
            "from_address": F.expr("lower(tx.from_address)"),
            "to_address": F.expr("lower(tx.to_address)"),
            "value": parse_coin_amount("tx.value_wei", settings.native_decimals),
            "gas_price": parse_coin_amount("tx.gas_price", settings.native_decimals),
        }
    )
    parsed_receipts = receipts.withColumns(
        {"gas_units": parse_uint32("gas_used"), "has_receipt": F.lit(True)}
    )
    is_valid = "timestamp is not null and fields_ok and gas_units is not null"
    return txs.join(parsed_receipts, "hash_key", "left").selectExpr(
        "block_number",
        "timestamp",
        "from_address",
        "to_address",
        "value",
        "lower(hex(hash_key)) as transaction_hash",
        "gas_price",
        "gas_units as gas_used",
        "gas_price * gas_units as gas_fee",
        "lower(tx_status) <=> '0x0' as failed",
        "bigint(position) as position",
        """case when timestamp is null then 'bad_block_time'
                when position is null then 'no_txs'
                when not fields_ok then 'bad_field'
                when has_receipt is null then 'no_receipt'
                when gas_units is null then 'bad_receipt' end as reason""",
        f"if({is_valid}, null, lower(tx.tx_hash)) as rejected_hash",
        f"if({is_valid}, null, to_json(struct(block_time, tx.*, gas_used, tx_status))) as raw_fields",
    )


def validate_logs(logs: DataFrame, token_decimals: int | None = None) -> DataFrame:
    """Validate and decode current transfer logs, which must have `has_block` and `block_time` columns.

    If `token_decimals` is set, a `value_usdt` column is added. With fewer than two decimals an amount can
    overflow that column, in which case the row is rejected as `bad_field`.
    """
    decoded_columns = {
        "timestamp": parse_uint32("block_time"),
        "from_address": topic_to_address("get(topics, 1)"),
        "to_address": topic_to_address("get(topics, 2)"),
        "transaction_hash": normalize_hash("tx_hash"),
        "amount_digits": hex_to_decimal_string("payload"),
    }
    fields_ok = (
        is_hash("tx_hash")
        & is_hash("get(topics, 1)")
        & is_hash("get(topics, 2)")
        & is_amount("payload")
    )
    scaled_columns = (
        {}
        if token_decimals is None
        else {"value_usdt": parse_token_amount("amount_digits", token_decimals)}
    )
    is_overflow = "value_usdt is null" if token_decimals in (0, 1) else "false"
    reason = F.expr(f"""case when not has_block then 'no_block'
                 when timestamp is null then 'bad_block_time'
                 when not fields_ok or {is_overflow} then 'bad_field' end""")
    validated = (
        logs.withColumns(decoded_columns | {"fields_ok": fields_ok})
        .withColumns(scaled_columns)
        .withColumn("reason", reason)
    )
    return validated.selectExpr(
        "block_number",
        "lower(contract_address) as contract_address",
        *decoded_columns,
        *scaled_columns,
        "log_index as position",
        "reason",
        "if(reason is null, null, lower(tx_hash)) as rejected_hash",
        "if(reason is null, null, to_json(struct(block_time, contract_address, tx_hash, topics, payload))) raw_fields",
    )


def select_valid_transactions(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the transactions table from the output of `validate_transactions`."""
    return validated.filter("reason is null").selectExpr(
        *TRANSACTION_COLUMNS, *extra_columns
    )


def select_valid_transfers(validated: DataFrame) -> DataFrame:
    """Return the token transfers table from the output of `validate_logs`."""
    return validated.filter("reason is null").selectExpr(*TRANSFER_COLUMNS)


def rejected_transactions(validated: DataFrame) -> DataFrame:
    """Return the blocks and transactions rejected by `validate_transactions`, in the quarantine schema.

    The first row of a malformed block also emits the block-level record, which avoids a second scan of all blocks.
    """
    entities_sql = explode_variants_sql(
        {
            "entity": "'transaction'",
            "applies": "position is not null",
            "position": "position",
            "tx_hash": "rejected_hash",
            "raw_fields": "raw_fields",
        },
        {
            "entity": "'block'",
            "applies": "reason in ('bad_block_time', 'no_txs') and coalesce(position, 0) = 0",
            "raw_fields": "to_json(from_json(raw_fields, 'block_time string'))",
        },
    )
    candidates = validated.filter("reason is not null").selectExpr(
        "block_number", "reason", entities_sql
    )
    return candidates.filter("applies").selectExpr(*QUARANTINE_COLUMNS)


def rejected_logs(validated: DataFrame) -> DataFrame:
    """Return the logs rejected by `validate_logs`, in the quarantine schema."""
    invalid = validated.filter("reason is not null").selectExpr(
        "*", "'log' as entity", "rejected_hash as tx_hash"
    )
    return invalid.selectExpr(*QUARANTINE_COLUMNS)


def raise_if_quarantined(quarantined: DataFrame) -> None:
    """Enforce strict mode by raising `InvalidRecordError` for the first quarantined record in block order."""
    record = quarantined.orderBy("block_number", "entity", "position").first()
    if record is not None:
        hash_suffix = f" {record.tx_hash}" if record.tx_hash else ""
        raise InvalidRecordError(
            f"block {record.block_number}: invalid {record.entity}{hash_suffix} ({record.reason})"
        )
