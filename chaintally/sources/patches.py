"""Merge-on-read patches: small keyed updates applied to a stored table until they are compacted into it.

A patch contains new rows, each with its partition in `part`, and one tombstone (null `part`) per replaced key.
Tombstones are written to separate files, so a scan for one row type skips the other.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chaintally import files
from chaintally.operators.joins import NUMBER_BYTES, lookup
from chaintally.runtime import PARQUET_CODEC


@dataclass(frozen=True)
class Patch:
    """Metadata for a stored patch: its location, key columns, affected partitions and size.

    `key_bytes` is the in-memory size of its keys, or None if it was not recorded.
    """

    folder: str
    key_columns: list[str]
    parts: list[int]
    n_bytes: int
    key_bytes: int | None = None


def apply_patches(
    base_df: DataFrame,
    root: str,
    patches: Sequence[Patch],
    parts: Collection[int] | None,
) -> DataFrame:
    """Apply `patches`, ordered oldest to newest, to `base_df`, the base rows of the partitions in `parts`.

    Spark would estimate the size of a patch's keys from the whole patch and shuffle the table for the join.
    To avoid this, keys that are known to be small are broadcast.
    """
    relevant_patches = [
        patch
        for patch in patches
        if parts is None or set(parts).intersection(patch.parts)
    ]
    df = base_df
    for patch in relevant_patches:
        patch_df = _read_patch(
            base_df.withColumn("part", F.lit(0).cast("long")), root, patch
        )
        inserts = patch_df.filter(
            F.col("part").isNotNull() if parts is None else F.col("part").isin(*parts)
        )
        if patch.key_bytes != 0:
            keys = patch_df.filter("part is null").select(*patch.key_columns)
            df = _anti_join(
                df,
                keys if patch.key_bytes is None else lookup(keys, 1, patch.key_bytes),
            )
        df = df.unionByName(inserts.drop("part"))
    return df


def push_patch(
    root: str,
    patches: Sequence[Patch],
    folder: str,
    df: DataFrame,
    keys: DataFrame,
    parts: Collection[int],
    *,
    rebalance: bool = True,
) -> list[Patch]:
    """Write a patch to `folder` and return the updated patch list.

    Uses size-tiered compaction: the latest patches are merged into the new one once two of them are similar
    in size. This keeps both the patch count and write amplification logarithmic. If `rebalance` is False,
    rows are written by the tasks that produce them, as for a single-partition table.
    """
    n_retained = len(patches) - 1
    while n_retained > 0 and patches[n_retained - 1].n_bytes <= 2 * sum(
        p.n_bytes for p in patches[n_retained:]
    ):
        n_retained -= 1
    to_compact = patches[n_retained:] if n_retained < len(patches) - 1 else []
    if any(patch.key_columns != keys.columns for patch in patches):
        raise ValueError(
            f"the table is patched by {patches[0].key_columns}, not by {keys.columns}"
        )
    for patch in reversed(to_compact):
        patch_df = _read_patch(df, root, patch)
        df = df.unionByName(_anti_join(patch_df.filter("part is not null"), keys))
        keys, parts = keys.unionByName(
            patch_df.filter("part is null").select(*keys.columns)
        ), {*parts, *patch.parts}
    widths = (
        F.octet_length(name) if dtype == "string" else F.lit(0)
        for name, dtype in keys.dtypes
    )
    key_bytes = F.sum(
        F.when(
            F.col("part").isNull(),
            sum(F.nvl(width, F.lit(0)) + NUMBER_BYTES for width in widths),
        )
    )
    df = df.hint("rebalance") if rebalance else df
    with_tombstones = df.unionByName(keys.distinct(), allowMissingColumns=True)
    observation = Observation()
    writer = with_tombstones.observe(
        observation, F.nvl(key_bytes, F.lit(0)).alias("key_bytes")
    ).write
    writer.parquet(f"{root}/{folder}", compression=PARQUET_CODEC)
    n_bytes = files.size(df.sparkSession, f"{root}/{folder}")
    new_patch = Patch(
        folder, keys.columns, sorted(parts), n_bytes, observation.get["key_bytes"]
    )
    return [*patches[: len(patches) - len(to_compact)], new_patch]


def _read_patch(template_df: DataFrame, root: str, patch: Patch) -> DataFrame:
    return template_df.sparkSession.read.schema(template_df.schema).parquet(
        f"{root}/{patch.folder}"
    )


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns, "left_anti").select(*df.columns)
