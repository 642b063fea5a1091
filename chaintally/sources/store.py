"""A versioned table store with atomic multi-table commits.

Spark writes every change as plain Parquet files to a new subdirectory. A small numbered JSON manifest then
records the current subdirectories and the job's progress. Nothing is overwritten, so an interrupted job
leaves the previous snapshot intact, and readers never see a partial update.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chaintally import files
from chaintally.functions.buckets import bucket_number
from chaintally.runtime import PARQUET_CODEC, run_together, scratch_folder
from chaintally.settings import BlockRange
from chaintally.sources import patches
from chaintally.sources.patches import Patch

# Compact patches once their total size reaches this fraction of the size of the partitions they modify.
COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class Table:
    """A table layout with one partition per `width` values of the integer expression `key`.

    A table without a key has a single partition. Rows within each file are sorted by `cluster_by`, if
    given, and then by the key, so that filters on either can skip row groups.
    """

    name: str
    key: str | None = None
    width: int = 1
    cluster_by: str | None = None

    @classmethod
    def by_block(cls, name: str, width: int) -> Table:
        return cls(name, "block_number", width)

    def part(self) -> Column:
        """Return the expression for a row's partition ID."""
        return bucket_number(self.key or "0L", self.width)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the sorted partition IDs of `df`. Only one value per partition is collected to the driver."""
        return (
            sorted(row[0] for row in df.select(self.part()).distinct().collect())
            if self.key
            else [0]
        )

    def span_of(self, parts: Collection[int]) -> BlockRange:
        """Return the smallest range of key values that covers `parts`."""
        return BlockRange(
            min(parts, default=0) * self.width,
            (max(parts, default=0) + 1) * self.width - 1,
        )


@dataclass(frozen=True)
class PartitionWrite:
    """A write that overwrites the partitions in `replaces`: all if None, none (an append) if empty."""

    table: Table
    rows: DataFrame
    replaces: Collection[int] | None = None


@dataclass(frozen=True)
class Upsert:
    """A write that replaces the stored rows matching `keys` with `rows`. Both must fall within `parts`."""

    table: Table
    rows: DataFrame
    keys: DataFrame
    parts: Collection[int]


Update = PartitionWrite | Upsert


class Store:
    """The tables in an output directory as of its latest commit. Supports a single writer at a time.

    If `root` is omitted, tables go to a temporary directory that lasts as long as the application. If
    `keep_versions` is set, directories written by this instance are deleted that many commits after being superseded.
    Directories from earlier runs are never deleted; use `superseded_folders` to list them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root or scratch_folder(spark, "output")
        self.version = self._latest_version()
        manifest = (
            json.loads(files.read_text(spark, self._commit_path(self.version)))
            if self.version
            else {}
        )
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._keep_versions = keep_versions
        self._own_folders: dict[str, int] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def layout(self, name: str) -> Table:
        return Table(**self._tables[name]["layout"])

    def folders(self, name: str, parts: Collection[int] | None = None) -> list[str]:
        """List a table's partition directories. External readers need the table compacted first (see `compacted`)."""
        requested_parts = None if parts is None else set(parts)
        partition_folders = self._tables[name]["folders"]
        return [
            f"{self.root}/{folder}"
            for part, folder in partition_folders
            if requested_parts is None or part in requested_parts
        ]

    def superseded_folders(self, name: str) -> list[str]:
        """List a table's obsolete directories. They are safe to delete once no reader uses an older version."""
        active_folders = {
            *self.folders(name),
            *(f"{self.root}/{patch.folder}" for patch in self._patches(name)),
        }
        active_parents = {folder.rpartition("/part=")[0] for folder in active_folders}
        candidates = []
        for version_dir in files.list_subdirectories(self.spark, f"{self.root}/{name}"):
            folder, version_match = f"{self.root}/{name}/{version_dir}", re.fullmatch(
                r"v(\d+)-\w+", version_dir
            )
            if folder in active_parents:
                candidates += [
                    f"{folder}/{part}"
                    for part in files.list_subdirectories(self.spark, folder)
                ]
            elif version_match and int(version_match[1]) <= self.version:
                candidates.append(folder)
        return [folder for folder in candidates if folder not in active_folders]

    def read(self, name: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read a table with its patches applied, optionally limited to the given partitions."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        base_df = self.spark.read.load(self.folders(name, parts), "parquet", schema)
        return patches.apply_patches(base_df, self.root, self._patches(name), parts)

    def read_blocks(self, name: str, block_range: BlockRange) -> DataFrame:
        """Read the rows in a block range, pruning partitions outside it."""
        table = self.layout(name)
        return block_range.select(
            self.read(name, self._parts_in(table, block_range)), table.key
        )

    def merged(
        self,
        table: Table,
        df: DataFrame,
        parts: Collection[int] | None = None,
        drop: DataFrame | None = None,
    ) -> DataFrame:
        """Union `df` with the stored rows in `parts`, excluding stored rows that match `drop` on its columns."""
        if table.name not in self:
            return df
        stored_df = self.read(table.name, parts)
        if drop is not None:
            stored_df = stored_df.join(drop, drop.columns, "left_anti")
        return df.unionByName(stored_df)

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame, parts: Collection[int]
    ) -> PartitionWrite:
        """Build a copy-on-write upsert that replaces the rows matching `keys` with `df`, all within `parts`."""
        return PartitionWrite(table, self.merged(table, df, parts, drop=keys), parts)

    def amend(
        self, table: Table, df: DataFrame, keys: DataFrame, parts: Collection[int]
    ) -> Update:
        """Build a merge-on-read upsert that writes only `df` and `keys`, or a rewrite if compaction is due."""
        if table.name not in self:
            return PartitionWrite(table, df)
        existing_patches = self._patches(table.name)
        if table.key is None and all(
            patch.key_bytes == 0 for patch in existing_patches
        ):
            # In an unpartitioned table, append-only patches are as cheap to read as the base files.
            return Upsert(table, df, keys, parts)
        patched_parts = {part for patch in existing_patches for part in patch.parts}
        base_bytes = sum(
            files.size(self.spark, folder)
            for folder in self.folders(table.name, patched_parts)
        )
        if (
            existing_patches
            and sum(patch.n_bytes for patch in existing_patches)
            >= COMPACTION_RATIO * base_bytes
        ):
            # Keys that include the partition key cannot match elsewhere, so one read covers all compacted partitions.
            return self.upsert(
                table,
                df,
                keys,
                {*parts, *patched_parts} if table.key in keys.columns else parts,
            )
        return Upsert(table, df, keys, parts)

    def compacted(self, name: str) -> PartitionWrite:
        """Build a write that compacts a table's patches into its partitions."""
        return PartitionWrite(self.layout(name), self.read(name, ()), replaces=())

    def replace_blocks(
        self, table: Table, df: DataFrame, block_range: BlockRange
    ) -> PartitionWrite:
        """Build a write that overwrites a block range with `df` and preserves the rest of the table."""
        if block_range.is_everything or table.name not in self:
            return PartitionWrite(table, df)
        parts = self._parts_in(table, block_range)
        retained_df = self.read(table.name, parts).filter(
            ~block_range.condition(table.key)
        )
        return PartitionWrite(table, df.unionByName(retained_df), parts)

    def amend_blocks(
        self, table: Table, df: DataFrame, block_range: BlockRange
    ) -> Update:
        """Like `replace_blocks`, but use a patch if the range is no wider than a partition."""
        if (
            block_range.first is None
            or block_range.last is None
            or block_range.last - block_range.first >= table.width
        ):
            return self.replace_blocks(table, df, block_range)
        keys = self.spark.range(block_range.first, block_range.last + 1).toDF(table.key)
        return self.amend(
            table,
            df,
            keys,
            range(
                block_range.first // table.width, block_range.last // table.width + 1
            ),
        )

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for the next version of `name`, relative to the root."""
        return f"{name}/v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, *updates: Update, **progress: Any) -> None:
        """Write the updates concurrently, then publish them atomically with the `progress` markers."""
        entries = run_together(
            self.spark, [partial(self._write, update) for update in updates]
        )
        manifest = {
            "progress": self.progress | progress,
            "tables": self._tables
            | {update.table.name: entry for update, entry in zip(updates, entries)},
        }
        files.publish_text(
            self.spark, self._commit_path(self.version + 1), json.dumps(manifest)
        )
        self.version, self.progress, self._tables = (
            self.version + 1,
            manifest["progress"],
            manifest["tables"],
        )
        if self._keep_versions is not None:
            self._remove_own_folders(self.version - self._keep_versions)

    def _write(self, update: Update) -> dict:
        table = update.table
        df = update.rows
        retained_folders = []
        if isinstance(update, Upsert):
            return self._entry_for(table) | {"patches": self._write_patch(update)}
        if update.replaces is not None and table.name in self:
            replaced_parts = set(update.replaces)
            compacted_parts = {
                part for patch in self._patches(table.name) for part in patch.parts
            } - replaced_parts
            retained_folders = [
                (part, folder)
                for part, folder in self._entry_for(table)["folders"]
                if part not in replaced_parts | compacted_parts
            ]
            df = (
                df.unionByName(self.read(table.name, compacted_parts))
                if compacted_parts
                else df
            )
        new_folders = self._write_parts(table, df)
        self._own_folders |= {folder: self.version for _, folder in new_folders}
        return {
            "layout": asdict(table),
            "schema": df.schema.jsonValue(),
            "folders": sorted(retained_folders + new_folders),
        }

    def _write_parts(self, table: Table, df: DataFrame) -> list[tuple[int, str]]:
        folder = self.new_folder(table.name)
        if table.key is None:
            df.write.parquet(f"{self.root}/{folder}", compression=PARQUET_CODEC)
            return [(0, folder)]
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        df = df.withColumn("part", table.part()).hint("rebalance", "part")
        sort_columns = [
            F.expr(column) for column in ("part", table.cluster_by, table.key) if column
        ]
        writer = df.sortWithinPartitions(*sort_columns).write
        writer.parquet(
            f"{self.root}/{folder}", partitionBy="part", compression=PARQUET_CODEC
        )
        partition_dirs = [
            name
            for name in files.list_subdirectories(self.spark, f"{self.root}/{folder}")
            if name.startswith("part=")
        ]
        return [
            (int(name.removeprefix("part=")), f"{folder}/{name}")
            for name in partition_dirs
        ]

    def _write_patch(self, update: Upsert) -> list[dict]:
        table = update.table
        folder = self.new_folder(update.table.name)
        df = update.rows.withColumn("part", table.part())
        existing_patches = self._patches(table.name)
        is_partitioned = table.key is not None
        patch_stack = patches.push_patch(
            self.root,
            existing_patches,
            folder,
            df,
            update.keys,
            update.parts,
            rebalance=is_partitioned,
        )
        self._own_folders[folder] = self.version
        return [asdict(patch) for patch in patch_stack]

    def _remove_own_folders(self, min_retained_version: int) -> None:
        """Delete expired directories written by this instance. `_own_folders` maps each to the last version using it."""
        for name, entry in self._tables.items():
            active_folders = [
                *(folder for _, folder in entry["folders"]),
                *(patch.folder for patch in self._patches(name)),
            ]
            self._own_folders |= {
                folder: self.version
                for folder in active_folders
                if folder in self._own_folders
            }
        for folder in [
            folder
            for folder, version in self._own_folders.items()
            if version < min_retained_version
        ]:
            del self._own_folders[folder]
            version_dir = folder.partition("/part=")[0]
            is_last = not any(
                other.startswith(f"{version_dir}/") for other in self._own_folders
            )
            files.remove(
                self.spark, f"{self.root}/{version_dir if is_last else folder}"
            )

    def _entry_for(self, table: Table) -> dict:
        entry = self._tables[table.name]
        if entry["layout"] != asdict(table):
            raise ValueError(
                f"{table.name} is stored as {entry['layout']}; replace all of it to change that"
            )
        return entry

    def _patches(self, name: str) -> list[Patch]:
        return [Patch(**fields) for fields in self._tables[name].get("patches", ())]

    def _parts_in(self, table: Table, block_range: BlockRange) -> set[int]:
        stored_parts = {part for part, _ in self._tables[table.name]["folders"]}
        stored_parts.update(
            part for patch in self._patches(table.name) for part in patch.parts
        )
        return {
            part
            for part in stored_parts
            if block_range.overlaps(part * table.width, (part + 1) * table.width - 1)
        }

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:09d}.json"

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
