"""Streaming results must match batch results regardless of arrival order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chaintally import Settings, Store, ledger, plans
from chaintally.operators.reporting import ANALYSES
from chaintally.runtime import materialize_with_count
from chaintally.sources.raw import RawFolder
from chaintally.streaming.feed import open_feed
from chaintally.streaming.monitors import maintain_slow_block_alerts
from tests import chains
from tests.chains import BASE_EPOCH_SECONDS, A, B, ChainBuilder, transaction
from tests.compare import as_tuples, assert_same_rows, run_expected_sql

SMALL_PARTITION_SETTINGS = Settings(live_part_blocks=20)


def test_late_block_retracts_alert_in_distant_partition(spark, tmp_path):
    initial_chain = ChainBuilder()
    late_chain = ChainBuilder()
    txs = [transaction(1, A, B)]
    initial_chain.block(5, BASE_EPOCH_SECONDS, txs)
    initial_chain.block(5_000_000, BASE_EPOCH_SECONDS + 24, txs)
    late_chain.block(70_000, BASE_EPOCH_SECONDS + 12, txs)
    out_dir = str(tmp_path / "out")

    alerts_df = plans.stream_slow_blocks(
        spark, initial_chain.deliver(tmp_path / "raw"), out_dir
    )
    assert as_tuples(alerts_df) == [(5_000_000, BASE_EPOCH_SECONDS + 24, 5, 24)]
    folders_before = Store(spark, out_dir).folders("held_blocks", [0])
    assert (
        as_tuples(
            plans.stream_slow_blocks(
                spark, late_chain.deliver(tmp_path / "raw"), out_dir
            )
        )
        == []
    )
    assert Store(spark, out_dir).folders("held_blocks", [0]) == folders_before


def test_running_stream_processes_all_new_files(spark, tmp_path):
    data_dir = ChainBuilder().deliver(tmp_path / "raw")
    store = Store(spark, str(tmp_path / "out"))
    block_feed = open_feed(
        RawFolder(spark, data_dir), "chain_blocks", str(tmp_path / "work"), batches=1
    )
    query = maintain_slow_block_alerts(block_feed).start(store, every="1 second")
    try:
        for batch in chains.worked_example().shuffled_into(3):
            batch.deliver(tmp_path / "raw")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store.read("slow_block_alerts"),
        run_expected_sql("stream_slow_blocks", data_dir),
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    for table in ("chain_blocks", "tx_receipts"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert as_tuples(plans.stream_transactions(spark, str(tmp_path))) == []
    assert not spark.streams.active
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_appending_block_to_large_partition_processes_only_new_rows(
    spark, tmp_path, monkeypatch
):
    def write_blocks(block_numbers):
        chain = ChainBuilder()
        for number in block_numbers:
            chain.block(
                number, BASE_EPOCH_SECONDS + 12 * number, [transaction(number, A, B)]
            )
            chain.receipt(number)
        return chain.deliver(tmp_path / "raw")

    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "out").glob("[!_]*/**/*.parquet")
        )

    def materialize_and_record_count(df):
        materialized_df, row_count = materialize_with_count(df)
        decoded_row_counts.append(row_count)
        return materialized_df

    plans.stream_transactions(spark, write_blocks(range(2000)), str(tmp_path / "out"))
    row_count_before = count_stored_rows()
    decoded_row_counts = []
    monkeypatch.setattr(ledger, "materialize", materialize_and_record_count)
    assert (
        plans.stream_transactions(
            spark, write_blocks([2000]), str(tmp_path / "out")
        ).count()
        == 2001
    )
    assert decoded_row_counts == [1]
    assert count_stored_rows() - row_count_before <= 8
