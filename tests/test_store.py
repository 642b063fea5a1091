"""Tests for the output store and the shared scratch directory."""

import random
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from chaintally import BlockRange, Store, runtime
from chaintally.sources.export import export
from chaintally.sources.store import PartitionWrite, Table
from tests.compare import assert_same_rows

NUMBERS_TABLE = Table.by_block("numbers", 10)


def make_block_rows(spark, first_block, last_block, label):
    return spark.range(first_block, last_block + 1).selectExpr(
        "id as block_number", f"'{label}' as label"
    )


def collect_labels(df):
    return "".join(row.label for row in df.orderBy("block_number").collect())


def test_replace_blocks_handles_partial_and_emptied_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, -5, 34, "a")))
    store.commit(
        store.replace_blocks(
            NUMBERS_TABLE, make_block_rows(spark, 5, 6, "b"), BlockRange(5, 24)
        )
    )

    reopened = Store(spark, str(tmp_path))
    assert collect_labels(reopened.read("numbers")) == "a" * 10 + "bb" + "a" * 10
    assert len(reopened.read_blocks("numbers", BlockRange(3, 12)).inputFiles()) == 1
    assert collect_labels(reopened.read_blocks("numbers", BlockRange(3, 12))) == "aabb"


def test_superseded_folders_exclude_current_and_uncommitted_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 0, 29, "a")))
    store.commit(PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 8, 11, "b")))
    store.commit(
        PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 12, 13, "c"), replaces=[1])
    )
    (tmp_path / store.new_folder("numbers")).mkdir()

    first_commit_dir, second_commit_dir, _, _ = sorted((tmp_path / "numbers").iterdir())
    assert store.superseded_folders("numbers") == [
        str(first_commit_dir),
        str(second_commit_dir / "part=1"),
    ]
    assert collect_labels(store.read("numbers")) == "bbcc"


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 0, 2, "a")), step=1
    )
    failing_write = PartitionWrite(
        Table("other"), spark.range(1).selectExpr("int(raise_error('on purpose')) as x")
    )
    with pytest.raises(Exception, match="on purpose"):
        store.commit(
            PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 0, 2, "b")),
            failing_write,
            step=2,
        )

    reopened = Store(spark, str(tmp_path))
    assert (
        collect_labels(reopened.read("numbers")),
        reopened.progress,
        "other" in reopened,
    ) == ("aaa", {"step": 1}, False)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(writer="one")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="other")


def test_reopened_store_loads_latest_commit(spark, tmp_path):
    for step in range(12):
        store = Store(spark, str(tmp_path))
        assert store.version == store.progress.get("step", 0) == step
        store.commit(step=step + 1)


def test_partial_write_cannot_change_partitioning(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 0, 2, "a")))
    with pytest.raises(ValueError, match="is stored as"):
        store.commit(
            PartitionWrite(
                Table.by_block("numbers", 7),
                make_block_rows(spark, 3, 4, "b"),
                replaces=(),
            )
        )


def test_edge_case_values_round_trip_in_each_export_format(spark, tmp_path):
    df = spark.sql(
        """VALUES ('', 0.1d + 0.2d, 999999999999999999999999999999999999.99, timestamp_ntz'2024-03-10 02:30:00'),
                  ('a,"b"', 1e-300d, 0.00, timestamp_ntz'2106-02-07 07:28:15'),
                  (null, null, null, null), (null, null, null, null)"""
    )
    exported = export(spark, {"values": df}, str(tmp_path))
    for file_format in ("parquet", "json", "csv"):
        assert_same_rows(exported[f"{file_format}/values"], df, tolerance=0)


def test_export_overwrites_previous_output(spark, tmp_path):
    for label in "ab":
        export(spark, {"numbers": make_block_rows(spark, 0, 1, label)}, str(tmp_path))
    for file_format in ("parquet", "json", "csv"):
        export_dir = str(tmp_path / file_format / "numbers")
        assert (
            collect_labels(
                spark.read.load(
                    export_dir, file_format, header=True, recursiveFileLookup=True
                )
            )
            == "bb"
        )


def test_upserts_and_deletes_keep_rewrites_and_disk_usage_bounded(spark, tmp_path):
    def make_labels(block_numbers, step):
        return {
            number: sha256(f"{number}/{step}".encode()).hexdigest()
            for number in block_numbers
        }

    def to_dataframe(labels_by_block):
        return spark.createDataFrame(
            list(labels_by_block.items()), "block_number long, label string"
        ).coalesce(1)

    def count_stored_bytes():
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    store = Store(spark, str(tmp_path), keep_versions=1)
    table = Table.by_block("numbers", 1000)
    expected, rng, rewrite_count = make_labels(range(2000), 0), random.Random(3), 0
    store.commit(PartitionWrite(table, to_dataframe(expected)))
    initial_bytes = count_stored_bytes()
    for step in range(1, 21):
        keys, folders_before = rng.sample(range(1000, 2100), 60), store.folders(
            "numbers", [1]
        )
        upserts = make_labels(keys[10:], step)
        expected = {
            number: label for number, label in expected.items() if number not in keys
        } | upserts
        store.commit(
            store.amend(
                table,
                to_dataframe(upserts),
                to_dataframe(make_labels(keys, 0)).select("block_number"),
                [1, 2],
            )
        )
        rewrite_count += store.folders("numbers", [1]) != folders_before
        assert count_stored_bytes() < 2.5 * initial_bytes
    assert 1 <= rewrite_count <= 3

    reopened = Store(spark, str(tmp_path))
    assert sorted(reopened.read("numbers").collect()) == sorted(expected.items())
    assert reopened.read_blocks("numbers", BlockRange(2000)).count() == sum(
        number >= 2000 for number in expected
    )
    reopened.commit(reopened.compacted("numbers"))
    assert sorted(spark.read.parquet(*reopened.folders("numbers")).collect()) == sorted(
        expected.items()
    )


def test_retention_preserves_files_from_earlier_runs(spark, tmp_path):
    earlier_store = Store(spark, str(tmp_path))
    earlier_store.commit(
        PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 0, 2, "a"))
    )
    later_store = Store(spark, str(tmp_path), keep_versions=0)
    for label in "bcd":
        later_store.commit(
            PartitionWrite(NUMBERS_TABLE, make_block_rows(spark, 0, 22, label))
        )
    assert collect_labels(earlier_store.read("numbers")) == "aaa"
    assert len(list((tmp_path / "numbers").iterdir())) == 2


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_first_input_path(runtime.materialize(spark.range(3)))
    with runtime.scratch_scope(spark):
        scoped_path = get_first_input_path(runtime.materialize(spark.range(3)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(urlparse(runtime.shared_folder(spark)).path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster_session)
