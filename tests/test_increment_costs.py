"""Test how much data an incremental load rescans and rewrites."""

from chaintally import Store
from chaintally.plans.incremental import load_increment
from chaintally.sources.raw import RawFolder
from chaintally.sources.store import Table
from tests.chains import (
    BASE_EPOCH_SECONDS,
    OTHER_TOPIC,
    A,
    B,
    ChainBuilder,
    timestamp_at,
    transaction,
)
from tests.compare import assert_same_rows, run_expected_sql


def load(store, data_dir, seconds):
    load_increment(
        store,
        RawFolder(store.spark, data_dir),
        round(timestamp_at(seconds).timestamp() * 10**6),
    )


def add_block_with_transfer(chain, block_number, at):
    chain.block(
        block_number,
        BASE_EPOCH_SECONDS + 12 * block_number,
        [transaction(block_number, A, B)],
        at=at,
    )
    chain.receipt(block_number, at=at)
    return chain.transfer(block_number, block_number, A, B, 10**6, at=at)


def test_incremental_load_scans_logs_once_and_decodes_in_one_plan(
    spark, tmp_path, written
):
    chain, store = ChainBuilder(), Store(spark)
    for block_number in range(2):
        add_block_with_transfer(chain, block_number, at=block_number)
    data_dir = chain.write(tmp_path)
    load(store, data_dir, 0)
    written.clear()
    load(store, data_dir, 1)

    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in written]
    assert sum("lower(topics" in plan for plan in plans) == 1
    assert sum("max_by" in plan for plan in plans) == 1
    assert_same_rows(
        store.read("enriched"), run_expected_sql("enriched_transactions", data_dir)
    )


def test_incremental_load_handles_duplicates_nulls_and_empty_batches(spark, tmp_path):
    chain, store = ChainBuilder(), Store(spark)
    superseded_log = add_block_with_transfer(chain, 1, at=0)
    # The duplicate and malformed rows are synthetic.
    chain.add("event_logs", add_block_with_transfer(chain, 2, at=1))
    chain.block(3, BASE_EPOCH_SECONDS + 36, None, at=1)
    chain.transfer(2, 2, A, B, 5, at=1, topics=None)
    chain.transfer(2, 2, A, B, 5, at=1, payload=None)
    chain.add(
        "event_logs",
        superseded_log | {"topics": [OTHER_TOPIC], "fetched_at": timestamp_at(3)},
    )
    data_dir = chain.write(tmp_path)
    for seconds in range(4):
        load(store, data_dir, seconds)
    assert sorted(
        store.read("enriched").select("block_number", "log_value_usdt").collect()
    ) == [(1, None), (2, 1)]


def test_appends_do_not_rewrite_the_table(spark):
    store = Store(spark)
    table = Table("numbers")
    empty_keys = spark.range(0)
    store.commit(store.amend(table, spark.range(100), empty_keys, [0]))
    initial_folders = store.folders("numbers")
    for start in range(100, 900, 100):
        store.commit(
            store.amend(table, spark.range(start, start + 100), empty_keys, [0])
        )
    df = store.read("numbers")
    assert store.folders("numbers") == initial_folders
    assert len({path.rpartition("/")[0] for path in df.inputFiles()}) <= 5
    assert sorted(row.id for row in df.collect()) == list(range(900))
