"""Tests for micro-batch read, shuffle and write costs."""

import pyarrow.parquet as pq

from chaintally import plans
from chaintally.settings import DEFAULTS
from chaintally.sources.store import Store
from chaintally.streaming.maintenance import Batch
from chaintally.streaming.records import LiveRecords, block_changes
from tests.chains import BASE_EPOCH_SECONDS, A, B, ChainBuilder, transaction, tx_hash
from tests.test_scaling import NO_BROADCAST, executed_plan


def test_block_deduplication_avoids_sort_merge_join_and_compresses_state(spark, conf):
    conf(NO_BROADCAST)
    rows = [
        (1, "only", 5),
        (2, "old", 5),
        (2, "new", 6),
        (3, "twice", 5),
        (3, "twice", 5),
    ]
    fetches_df = spark.createDataFrame(
        rows, "block_number long, block_hash string, fetched_at long"
    )
    store = Store(spark)
    records = LiveRecords(
        store, Batch(block_changes(fetches_df, DEFAULTS), [0]), DEFAULTS
    )
    assert "SortMergeJoin" not in executed_plan(records.blocks)

    store.commit(*records.updates)
    state_df = store.read("held_blocks")
    assert sorted(state_df.collect()) == [
        (1, "only", 5),
        (2, "new", 6),
        (3, "twice", 5),
    ]
    assert (
        pq.read_metadata(state_df.inputFiles()[0]).row_group(0).column(1).compression
        == "ZSTD"
    )


def test_batch_scans_state_once_and_tombstones_only_replaced_receipts(
    spark, tmp_path, written
):
    first_batch = ChainBuilder()
    second_batch = ChainBuilder()
    out_dir = tmp_path / "out"
    first_batch.block(
        1, BASE_EPOCH_SECONDS, [transaction(number, A, B) for number in range(5)]
    )
    first_batch.receipt(0)
    for number in range(5):
        second_batch.receipt(number, gas=50_000, at=1)
    plans.stream_transactions(
        spark, first_batch.deliver(tmp_path / "raw"), str(out_dir)
    )
    written.clear()
    transactions_df = plans.stream_transactions(
        spark, second_batch.deliver(tmp_path / "raw"), str(out_dir)
    )

    assert [row.gas_used for row in transactions_df.collect()] == [50_000] * 5
    for name in ("held_blocks", "held_receipts"):
        assert (
            sum(any(f"/{name}/" in path for path in df.inputFiles()) for df in written)
            == 1
        )
    (patch_path,) = (out_dir / "held_receipts").glob("v000002-*")
    assert [
        row["tx_hash"]
        for row in pq.read_table(patch_path).to_pylist()
        if row["part"] is None
    ] == [tx_hash(0)]


def test_batches_handle_duplicates_nulls_and_corrections(spark, tmp_path):
    # The duplicate and malformed rows are synthetic.
    first_batch = ChainBuilder()
    second_batch = ChainBuilder()
    third_batch = ChainBuilder()
    duplicate_tx = transaction(1, A, B)
    null_hash_tx = transaction(0, A, B) | {"tx_hash": None}
    first_batch.add(
        "chain_blocks",
        first_batch.block(
            1,
            BASE_EPOCH_SECONDS,
            [duplicate_tx, duplicate_tx, null_hash_tx, None, transaction(2, A, B)],
        ),
    )
    first_batch.block(9, BASE_EPOCH_SECONDS, [duplicate_tx], block_number=None)
    first_batch.receipt(1)
    second_batch.block(20_000, BASE_EPOCH_SECONDS + 12, [duplicate_tx])
    second_batch.block(3, BASE_EPOCH_SECONDS + 24, [])
    second_batch.add("tx_receipts", second_batch.receipt(2, at=1))
    third_batch.receipt(1, gas=30_000, at=2)
    third_batch.receipt(2, at=2, gas_used=None)
    snapshots = []
    for batch in (first_batch, second_batch, third_batch):
        transactions_df = plans.stream_transactions(
            spark, batch.deliver(tmp_path / "raw"), str(tmp_path / "out")
        )
        snapshots.append(
            sorted(transactions_df.select("block_number", "gas_used").collect())
        )
    assert snapshots == [
        [(1, 21_000)] * 2,
        [(1, 21_000)] * 3 + [(20_000, 21_000)],
        [(1, 30_000)] * 2 + [(20_000, 30_000)],
    ]
