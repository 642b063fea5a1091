"""Reading a patched table does not shuffle its rows."""

import pyarrow.parquet as pq
import pytest

from chaintally.sources.store import PartitionWrite, Store, Table
from tests.test_scaling import NO_BROADCAST, executed_plan


@pytest.mark.parametrize("n_replaced", [0, 3])
def test_small_patch_key_set_is_broadcast(spark, conf, n_replaced):
    conf(NO_BROADCAST)
    store, table = Store(spark), Table("numbers")
    store.commit(PartitionWrite(table, spark.range(100)))
    store.commit(
        store.amend(table, spark.range(100, 105), spark.range(n_replaced), [0])
    )
    df = Store(spark, store.root).read("numbers")
    assert (
        "hashpartitioning"
        not in df._jdf.queryExecution().executedPlan().toString() + executed_plan(df)
    )
    assert sorted(row.id for row in df.collect()) == list(range(n_replaced, 105))


def test_keys_and_rows_use_separate_files_and_compaction_scans_each_once(
    spark, written
):
    store = Store(spark)
    table = Table("numbers", "id", 100)
    store.commit(PartitionWrite(table, spark.range(5)))
    store.commit(store.amend(table, spark.range(3, 200), spark.range(3, 200), [0, 1]))
    patch_files = [
        path for path in store.read("numbers").inputFiles() if "/part=" not in path
    ]
    for partition_ids in (pq.read_table(path)["part"] for path in patch_files):
        assert partition_ids.null_count in (0, len(partition_ids))

    store.commit(
        store.amend(table, spark.range(199, 210), spark.range(198, 210), [1, 2])
    )
    assert (
        written[-1]._jdf.queryExecution().analyzed().toString().count("isnull(part")
        == 1
    )
    assert sorted(row.id for row in store.read("numbers").collect()) == [
        *range(198),
        *range(199, 210),
    ]
