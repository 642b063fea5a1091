"""Test range ingestion, strict mode, quarantine, reruns and incremental loads."""

import json
from dataclasses import replace

import pyarrow.compute as pc
import pytest

from chaintally import BlockRange, InvalidRecordError, Settings, Store, plans
from tests import chains
from tests.chains import BASE_EPOCH_SECONDS, A, B, ChainBuilder, transaction, tx_hash
from tests.compare import as_tuples
from tests.stops import fail_at_commit

SMALL_PARTITION_SETTINGS = Settings(part_blocks=20, live_part_blocks=20)
MIDDLE_RANGE = BlockRange(99_985, 100_012)


def within(table, block_range):
    return table.filter(
        (pc.field("block_number") >= block_range.first)
        & (pc.field("block_number") <= block_range.last)
    )


def test_quarantine_preserves_raw_fields_and_clears_after_repair(spark, tmp_path):
    chain = chains.worked_example()
    out_dir = str(tmp_path / "out")
    chain.receipt(3, at=10, gas_used="500000")
    assert plans.ingest_transactions(spark, chain.write(tmp_path), out_dir).count() == 6
    (record,) = Store(spark, out_dir).read("rejected_transactions").collect()
    assert (record.block_number, record.position, record.tx_hash, record.reason) == (
        101,
        0,
        tx_hash(3),
        "bad_receipt",
    )
    assert json.loads(record.raw_fields)["gas_used"] == "500000"

    chain.receipt(3, at=20)
    repair_settings = Settings(BlockRange(101, 101), strict=True)
    plans.ingest_transactions(
        spark, chain.write(tmp_path), out_dir, settings=repair_settings
    )
    store = Store(spark, out_dir)
    assert (
        store.read("transactions").count(),
        store.read("rejected_transactions").count(),
    ) == (7, 0)


def test_strict_mode_validates_only_configured_token_logs(spark, tmp_path):
    chain = chains.worked_example()
    strict_settings = Settings(strict=True)
    chain.transfer(100, 1, A, B, 1, contract_address=B, payload="not hex")
    chain.transfer(100, 1, A, B, 1, topics=None)
    assert (
        plans.ingest_token_transfers(
            spark, chain.write(tmp_path), settings=strict_settings
        ).count()
        == 5
    )

    chain.transfer(103, 5, A, B, 10**38)
    with pytest.raises(
        InvalidRecordError, match=rf"block 103: invalid log {tx_hash(5)} \(bad_field\)"
    ):
        plans.ingest_token_transfers(
            spark, chain.write(tmp_path), settings=strict_settings
        )


def test_amount_overflow_for_zero_decimal_token_is_quarantined(spark, tmp_path):
    chain = chains.worked_example()
    out_dir = str(tmp_path / "out")
    chain.transfer(103, 5, A, B, 10**36 - 1)
    chain.transfer(103, 6, A, B, 10**36)
    transfers = plans.ingest_token_transfers(
        spark, chain.write(tmp_path), out_dir, settings=Settings(token_decimals=0)
    )
    assert max(row.value_usdt for row in transfers.collect()) == 10**36 - 1
    rejected = Store(spark, out_dir).read("rejected_logs")
    assert as_tuples(rejected.select("tx_hash", "reason")) == [
        (tx_hash(6), "bad_field")
    ]


def test_strict_range_ingest_resumes_and_retries_only_incomplete_ranges(
    spark, tmp_path
):
    chain = ChainBuilder()
    out_dir = str(tmp_path / "out")
    for number in (5, 25, 45):
        chain.block(number, BASE_EPOCH_SECONDS + number, [transaction(number, A, B)])
        chain.transfer(number, number, A, B, 10**6)
    chain.receipt(5)
    chain.receipt(45)

    def run_ingest():
        data_dir = chain.write(tmp_path)
        statuses = plans.strict_range_ingest(
            spark,
            data_dir,
            out_dir,
            parts_per_commit=2,
            settings=SMALL_PARTITION_SETTINGS,
        )
        return sorted(
            as_tuples(statuses.select("first_block", "status", "failed_block"))
        )

    def read_committed_blocks(table):
        return sorted(
            row.block_number for row in Store(spark, out_dir).read(table).collect()
        )

    with fail_at_commit(2):
        run_ingest()
    assert (
        read_committed_blocks("transactions")
        == read_committed_blocks("token_transfers")
        == [5]
    )
    committed_folders = Store(spark, out_dir).folders("transactions")

    assert run_ingest() == [(0, "done", None), (20, "failed", 25), (40, "done", None)]
    assert (
        read_committed_blocks("transactions")
        == read_committed_blocks("token_transfers")
        == [5, 45]
    )

    chain.receipt(25)
    assert run_ingest() == [(0, "done", None), (20, "done", None), (40, "done", None)]
    assert (
        read_committed_blocks("transactions")
        == read_committed_blocks("token_transfers")
        == [5, 25, 45]
    )
    assert Store(spark, out_dir).folders("transactions", [0]) == committed_folders


def test_strict_range_ingest_preserves_committed_ranges_and_completes_head_range(
    spark, tmp_path
):
    chain = ChainBuilder()
    out_dir = str(tmp_path / "out")

    def append_and_ingest(*block_numbers):
        for number in block_numbers:
            chain.block(
                number, BASE_EPOCH_SECONDS + number, [transaction(number, A, B)]
            )
            chain.receipt(number)
        plans.strict_range_ingest(spark, chain.write(tmp_path), out_dir)

    def read_committed_blocks():
        return sorted(
            row.block_number
            for row in Store(spark, out_dir).read("transactions").collect()
        )

    historical_blocks = [0, 100_000, 200_000, 300_000]
    with fail_at_commit(2):
        append_and_ingest(*historical_blocks, 400_000, 400_012)
    assert read_committed_blocks() == historical_blocks
    append_and_ingest()
    append_and_ingest(400_013)
    assert read_committed_blocks() == [*historical_blocks, 400_000, 400_012, 400_013]


def test_strict_range_ingest_rejects_partial_ranges(spark, worked_dir):
    with pytest.raises(ValueError, match="whole ranges"):
        plans.strict_range_ingest(
            spark, worked_dir, settings=Settings(BlockRange(100, 104))
        )


def test_strict_range_ingest_rejects_store_not_ingested_in_ranges(
    spark, worked_dir, tmp_path
):
    plans.ingest_transactions(spark, worked_dir, str(tmp_path))
    with pytest.raises(ValueError, match="not ingested in ranges"):
        plans.strict_range_ingest(spark, worked_dir, str(tmp_path))


def test_incremental_ingest_warns_on_rows_behind_watermark(spark, tmp_path):
    chain = chains.worked_example()
    out_dir = str(tmp_path / "out")
    plans.incremental_ingest(spark, chain.write(tmp_path), out_dir)
    chain.receipt(1, at=-1)
    with pytest.warns(UserWarning, match="1 raw rows"):
        plans.incremental_ingest(spark, chain.write(tmp_path), out_dir)
