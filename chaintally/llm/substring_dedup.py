"""Remove every long byte string that occurs more than once in a corpus (Lee et al., ACL 2022).

A suffix array of the whole corpus would not fit in one task, so the corpus is first partitioned into buckets that
co-locate identical strings. A window's anchor (its minimizer) is the smallest hash of its shorter substrings, so
identical windows have the same anchor. Consecutive windows with the same anchor form a segment. A segment whose
anchor occurs only once cannot repeat, and identical segments are deduplicated. Each bucket of remaining segments is
split into shards whose Burrows-Wheeler transforms are merged (`bwt`) to find the repeated ranges.

A hot anchor with too many segments for one bucket is repartitioned by longer anchors, and finally by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.batches import (
    limit_batch_bytes,
    map_groups,
    lengths_to_offsets,
    find_run_starts,
    iter_sorted_groups,
)
from chaintally.llm.bwt import find_repeated_ranges
from chaintally.llm.expressions import row_id_columns, text_or_empty
from chaintally.llm.storage import Workspace, materialize, partition_count
from chaintally.operators.joins import allow_skew_split
from chaintally.runtime import union_all

BUCKET_BYTES = 2**17
MAX_ANCHOR_BYTES = 2**21
MAX_SEGMENT_WINDOWS = 1024

_HASH_CHUNK_SIZE = 2**16
_ROW_BYTES = 80
_VARIANT_COLUMNS = ["anchor", "content"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row of `docs(doc_id, text, ...)`.

    A byte of the UTF-8 encoded text is removed if it belongs to a substring of `min_bytes` bytes that also occurs
    at another position, in the same or another document. Overlapping occurrences count, all occurrences are
    removed, and matches never cross document boundaries. `spans` holds the maximal removed ranges as end-exclusive
    byte offsets. `kept` is binary because a span can end inside a multi-byte character.

    Null text is treated as empty. Duplicate rows count as separate occurrences. IDs may be null or duplicated,
    other columns are ignored, and empty input returns no rows. `max_anchor_bytes` limits per-task memory and does
    not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *row_id_columns(),
        text_or_empty().cast("binary").alias("bytes"),
    )
    anchor_lengths = sorted(
        {min_bytes - min_bytes // 2, min_bytes - min_bytes // 16, min_bytes}
    )
    with Workspace(docs.sparkSession) as workspace:
        windows = _find_repeated_windows(
            texts.drop("doc_id"), min_bytes, anchor_lengths, max_anchor_bytes, workspace
        )
        span = F.expr(f"struct(start, start + n_windows + {min_bytes - 1} as end)")
        doc_spans = materialize(
            windows.groupBy("owner", "version").agg(
                F.sort_array(F.collect_set(span)).alias("covered")
            )
        )
    texts_with_spans = texts.join(doc_spans.rows, ["owner", "version"], "left").select(
        "doc_id", "bytes", "covered"
    )
    return texts_with_spans.mapInArrow(
        _remove_covered_bytes,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeated_windows(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    max_anchor_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the text key, `start` and `n_windows` of each run of repeated windows in `texts(owner, version, bytes)`."""
    split_segments = partial(_split_into_segments, length, anchor_lengths[0])
    schema = "owner long, version long, start long, n_windows long, anchor long, content long, may_loop boolean"
    all_segments = workspace.store(texts.mapInArrow(split_segments, schema)).rows
    anchor_counts = all_segments.groupBy("anchor").agg(
        F.expr("sum(1 + int(may_loop)) as count")
    )
    repeated_anchors = workspace.store(
        anchor_counts.filter("count > 1").select("anchor")
    )
    segments = all_segments.join(repeated_anchors.lookup(16), "anchor", "left_semi")
    copy_count = F.expr("count(*) as copies")
    first_occurrence = F.expr("min(struct(owner, version, start)) as first")
    variants = workspace.store(
        segments.groupBy(*_VARIANT_COLUMNS, "n_windows", "may_loop").agg(
            copy_count, first_occurrence
        )
    ).rows

    # Only variants without an exact duplicate need a search, for matches in another variant or within themselves.
    needs_search = F.expr(
        "min(copies) = 1 and (count(*) > 1 or bool_or(may_loop)) as is_open"
    )
    sized_variants = variants.withColumn("n_bytes", F.col("n_windows") + (length - 1))
    anchor_stats = sized_variants.groupBy("anchor").agg(
        F.expr("sum(n_bytes) as load"), needs_search
    )
    is_hot = (F.col("load") > max_anchor_bytes) & F.lit(len(anchor_lengths) > 1)
    candidates = sized_variants.join(
        allow_skew_split(anchor_stats.filter("is_open")), "anchor"
    )
    candidate_ranges = workspace.store(
        candidates.select(
            *_VARIANT_COLUMNS, "first.*", "n_bytes", is_hot.alias("is_hot")
        )
    )
    n_bytes, has_hot_anchors = (
        candidate_ranges.compact()
        .agg(F.expr("nvl(sum(n_bytes), 0)"), F.bool_or("is_hot"))
        .first()
    )
    candidate_segments = texts.join(
        candidate_ranges.lookup(_ROW_BYTES), ["owner", "version"]
    ).selectExpr(
        *_VARIANT_COLUMNS,
        "is_hot",
        "substring(bytes, int(start) + 1, int(n_bytes)) as bytes",
    )

    bucket = F.pmod(F.xxhash64("anchor"), partition_count(n_bytes, BUCKET_BYTES))
    buckets = (
        candidate_segments.filter("not is_hot")
        .select(*_VARIANT_COLUMNS, "bytes")
        .distinct()
        .withColumn("bucket", bucket)
    )
    search = partial(_search_buckets, length)
    match_dfs = [
        variants.filter("copies > 1").selectExpr(
            *_VARIANT_COLUMNS, "0L as start", "n_windows"
        ),
        map_groups(
            buckets,
            ["bucket"],
            search,
            "anchor long, content long, start long, n_windows long",
            ["anchor"],
        ),
    ]
    if has_hot_anchors:
        hot_segments = workspace.store(
            candidate_segments.filter("is_hot")
            .selectExpr("anchor as owner", "content as version", "bytes")
            .distinct()
        )
        hot_matches = _find_repeated_windows(
            hot_segments.rows, length, anchor_lengths[1:], max_anchor_bytes, workspace
        )
        match_dfs.append(
            hot_matches.withColumnsRenamed({"owner": "anchor", "version": "content"})
        )
    variant_matches = union_all(match_dfs).withColumnRenamed("start", "shift")
    segment_matches = segments.drop("n_windows").join(variant_matches, _VARIANT_COLUMNS)
    return segment_matches.selectExpr(
        "owner", "version", "start + shift as start", "n_windows"
    )


def window_anchors(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """For each window of `length` bytes, return the minimum hash of its substrings of `anchor_length` bytes."""
    hashes, span = data.astype(np.uint64), 1
    while span < anchor_length:
        step = min(span, anchor_length - span)
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        hashes, span = mixed + hashes[step:], span + step
    hashes = hashes * np.uint64(0xBF58476D1CE4E5B9)
    span = 1
    while span <= length - anchor_length:
        step = min(span, length - anchor_length + 1 - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes.view(np.int64)


def _split_into_segments(
    length: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, "bytes"):
        texts = batch["bytes"].to_pylist()
        data, offsets = b"".join(texts), lengths_to_offsets(
            [len(text) for text in texts]
        )
        if len(data) < length:
            continue
        symbols = np.frombuffer(data, np.uint8)
        chunks = (
            symbols[pos : pos + _HASH_CHUNK_SIZE + length - 1]
            for pos in range(0, len(data) - length + 1, _HASH_CHUNK_SIZE)
        )
        anchors = np.concatenate(
            [window_anchors(chunk, length, anchor_length) for chunk in chunks]
        )

        run_bounds = np.union1d(find_run_starts(anchors), offsets)
        oversized_runs = np.flatnonzero(np.diff(run_bounds) > MAX_SEGMENT_WINDOWS)
        extra_bounds = [
            np.arange(run_bounds[run], run_bounds[run + 1], MAX_SEGMENT_WINDOWS)[1:]
            for run in oversized_runs
        ]
        bounds = np.sort(np.concatenate([run_bounds, *extra_bounds]))
        row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        n_windows = (
            np.minimum(bounds[1:], offsets[row_indices + 1] - length + 1) - bounds[:-1]
        )
        starts, row_indices, n_windows = (
            column[n_windows > 0] for column in (bounds[:-1], row_indices, n_windows)
        )

        ends = starts + n_windows + length - 1
        segments = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(row_indices),
                "version": batch["version"].take(row_indices),
                "start": starts - offsets[row_indices],
                "n_windows": n_windows,
                "anchor": anchors[starts],
                "content": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, segments), np.uint64
                ).view(np.int64),
                "may_loop": np.array(
                    [
                        _may_repeat_within_segment(segment, length)
                        for segment in segments
                    ],
                    bool,
                ),
            }
        )


def _may_repeat_within_segment(segment: bytes, length: int) -> bool:
    """Return whether the segment could contain two identical windows.

    This is only possible if the bytes shared by all of its windows occur again later in the segment.
    """
    last_window_start = len(segment) - length
    return segment.find(segment[last_window_start:length], last_window_start + 1) >= 0


def _search_buckets(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, group_batches in iter_sorted_groups(batches, "bucket"):
        segments = pa.concat_batches(list(group_batches))
        row_indices, starts, counts = find_repeated_ranges(
            segments["bytes"].to_pylist(), length
        )
        yield pa.record_batch(
            {
                **{key: segments[key].take(row_indices) for key in _VARIANT_COLUMNS},
                "start": starts,
                "n_windows": counts,
            }
        )


def _remove_covered_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, "bytes"):
        texts = batch["bytes"].to_pylist()
        spans = [
            _merge_spans(raw_spans.values) if raw_spans.is_valid else []
            for raw_spans in batch["covered"]
        ]
        columns = [
            batch["doc_id"],
            [len(text) for text in texts],
            pa.array(spans, _SPANS_TYPE),
            list(map(_bytes_outside_spans, texts, spans)),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    starts = spans.field("start").to_numpy()
    max_ends = np.maximum.accumulate(spans.field("end").to_numpy())
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_ends[np.append(gaps, -1)].tolist(),
        )
    )


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
