"""Executor-side functions for the Jaccard similarity join: shingling and per-fragment counting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chaintally.llm.batches import (
    limit_batch_bytes,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    hash_sequences,
    iter_sorted_groups,
    split_words,
)

Batches = Iterable[pa.RecordBatch]

POSTINGS_SCHEMA = pa.schema(
    {
        "fragment": pa.int64(),
        "shingles": pa.binary(),
        "owners": pa.list_(pa.int64()),
        "run_lengths": pa.list_(pa.int32()),
    }
)
OVERLAPS_SCHEMA = "low long, high long, n_low long, set_key array<long>, size array<long>, copies array<long>, overlaps binary"

# Sentinel owner for a shingle that appears in multiple sets within a batch.
_MULTIPLE_OWNERS = 0

_HALF_HASH_BITS = np.uint64(32)
_COLUMNS_PER_PRODUCT = 4096


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than `n_words` words produces a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.vocabulary_hashes()[words.codes]
    window_hashes = hash_sequences(
        [np.roll(hashes, -shift) for shift in range(n_words)]
    )
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= n_words:
            sorted_hashes = np.sort(window_hashes[start : end - n_words + 1])
            sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        else:
            sets.append(
                hash_sequences(hashes[start:end, None]) if end > start else hashes[:0]
            )
    return sets


def summarize_sets(n_words: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the fingerprint (`set_key`) and `size` of its shingle set."""
    for batch in limit_batch_bytes(batches):
        sets = build_shingle_sets(batch["text"], n_words)
        keyed_batch = batch.drop_columns("text").append_column(
            "set_key", pa.array(_fingerprint_sets(sets))
        )
        yield keyed_batch.append_column("size", pa.array(map(len, sets), pa.int64()))


def segment_sets(
    n_words: int, n_fragments: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `segments`, its shingle set partitioned by fragment."""
    for batch in limit_batch_bytes(batches):
        sets = build_shingle_sets(batch["text"], n_words)
        lengths = [
            np.bincount(_assign_fragments(shingles, n_fragments), minlength=n_fragments)
            for shingles in sets
        ]
        segments = to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(np.concatenate(lengths)),
        )
        segments_per_set = to_list_array(
            segments, np.arange(len(sets) + 1) * n_fragments
        )
        yield batch.drop_columns("text").append_column("segments", segments_per_set)


def build_postings(
    n_words: int, n_fragments: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield one postings row per batch and fragment.

    Each row holds the low 32 bits of every distinct shingle, with the owners run-length encoded.
    """
    for batch in limit_batch_bytes(batches):
        sets = build_shingle_sets(batch["text"], n_words)
        keys, unique_indices = np.unique(_fingerprint_sets(sets), return_index=True)
        shingles = np.concatenate([sets[index] for index in unique_indices])
        owners = np.repeat(keys, [len(sets[index]) for index in unique_indices])
        unique_shingles, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_unshared = counts[inverse] == 1
        shared_shingles = unique_shingles[counts > 1]
        shingles = np.concatenate([shingles[is_unshared], shared_shingles])
        owners = np.concatenate(
            [owners[is_unshared], np.full(len(shared_shingles), _MULTIPLE_OWNERS)]
        )
        fragments = _assign_fragments(shingles, n_fragments)
        order = np.argsort(fragments, kind="stable")
        shingles, owners, fragments = shingles[order], owners[order], fragments[order]
        row_offsets, run_offsets = (
            np.append(find_run_starts(*by), len(order))
            for by in ([fragments], [fragments, owners])
        )
        yield pa.record_batch(
            {
                "fragment": fragments[row_offsets[:-1]].astype(np.int64),
                "shingles": [
                    shingles[start:end].astype("<u4").tobytes()
                    for start, end in pairwise(row_offsets)
                ],
                "owners": to_list_array(
                    owners[run_offsets[:-1]], np.searchsorted(run_offsets, row_offsets)
                ),
                "run_lengths": to_list_array(
                    np.diff(run_offsets).astype(np.int32),
                    np.searchsorted(run_offsets, row_offsets),
                ),
            },
            schema=POSTINGS_SCHEMA,
        )


def count_unshared_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the shingles unique to each set, per fragment. Truncated-hash collisions can only lower the count."""
    for _, group_batches in iter_sorted_groups(batches, "fragment"):
        postings = pa.concat_batches(list(group_batches))
        keys, owners = np.unique(
            postings["owners"].flatten().to_numpy(), return_inverse=True
        )
        shingles = np.frombuffer(
            b"".join(postings["shingles"].to_pylist()), "<u4"
        ).astype(np.uint64)
        owners = np.repeat(
            owners.astype(np.uint64), postings["run_lengths"].flatten().to_numpy()
        )
        packed_pairs = np.sort(shingles << _HALF_HASH_BITS | owners)
        packed_pairs = packed_pairs[find_run_starts(packed_pairs)]
        starts = find_run_starts(packed_pairs >> _HALF_HASH_BITS)
        unshared_pairs = packed_pairs[
            starts[np.diff(starts, append=len(packed_pairs)) == 1]
        ]
        counts = np.bincount(unshared_pairs.astype(np.uint32), minlength=len(keys))
        yield pa.record_batch(
            {"set_key": keys[counts > 0], "n_private": counts[counts > 0]}
        )


def count_partial_overlaps(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For each tile and fragment, yield the set metadata and the overlap matrix between the low and high blocks."""
    for (low, high, _), group_batches in iter_sorted_groups(
        batches, "low", "high", "fragment"
    ):
        tile_sets = pa.concat_batches(list(group_batches))
        n_low = int((tile_sets["block"].to_numpy() == low).sum())
        overlaps = _compute_overlap_matrix(
            tile_sets["segment"], *_tile_block_slices(n_low, low == high)
        )
        list_columns = {
            name: to_list_array(tile_sets[name], [0, len(tile_sets)])
            for name in ("set_key", "size", "copies")
        }
        yield pa.record_batch(
            {
                "low": [low],
                "high": [high],
                "n_low": [n_low],
                **list_columns,
                "overlaps": [overlaps.tobytes()],
            }
        )


def link_tiles(threshold: Fraction, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum each tile's partial overlaps and link the pairs whose Jaccard similarity is at least `threshold`.

    Yield each linked set with its connected-component `root` within the tile and its link count.
    """
    for (low, high), group_batches in iter_sorted_groups(batches, "low", "high"):
        partials = pa.concat_batches(list(group_batches))
        keys, sizes, copies = (
            partials[name][0].values.to_numpy()
            for name in ("set_key", "size", "copies")
        )
        left, right = _tile_block_slices(partials["n_low"][0].as_py(), low == high)
        total_overlaps = sum(
            np.frombuffer(buffer, "<i4").astype(np.int64)
            for buffer in partials["overlaps"].to_pylist()
        )
        intersection_sizes = total_overlaps.reshape(len(keys[left]), -1)
        union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
        adjacency = np.zeros((len(keys), len(keys)), bool)
        adjacency[left, right] = (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        n_links = adjacency @ copies
        result = pa.record_batch(
            {
                "set_key": keys,
                "root": _find_component_roots(adjacency, keys),
                "n_links": n_links,
            }
        )
        yield result.filter(n_links > 0)


def _fingerprint_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles.tobytes()) for shingles in sets], np.uint64
    ).view(np.int64)


def _assign_fragments(shingles: np.ndarray, n_fragments: int) -> np.ndarray:
    """Assign each shingle to a fragment by partitioning the hash space into equal ranges, preserving sort order."""
    return (
        (shingles >> _HALF_HASH_BITS) * np.uint64(n_fragments) >> _HALF_HASH_BITS
    ).astype(np.min_scalar_type(n_fragments))


def _tile_block_slices(n_low: int, is_diagonal: bool) -> tuple[slice, slice]:
    return slice(0, n_low), slice(0 if is_diagonal else n_low, None)


def _compute_overlap_matrix(
    segments: pa.ListArray, left: slice, right: slice
) -> np.ndarray:
    """Count pairwise overlaps by multiplying indicator matrices, with a column per shingle in two or more segments."""
    rows = np.repeat(
        np.arange(len(segments)), pc.list_value_length(segments).to_numpy()
    )
    _, inverse, counts = np.unique(
        segments.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    rows = rows[is_shared]
    columns = lengths_to_offsets(counts > 1)[inverse[is_shared]]
    n_columns = int((counts > 1).sum())
    overlaps = np.zeros((len(segments), len(segments)), "<i4")[left, right]
    for chunk_start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        matrix = np.zeros(
            (len(segments), min(_COLUMNS_PER_PRODUCT, n_columns - chunk_start)),
            np.float32,
        )
        in_chunk = (columns >= chunk_start) & (
            columns < chunk_start + _COLUMNS_PER_PRODUCT
        )
        matrix[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int32)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, keys: np.ndarray) -> np.ndarray:
    roots = keys.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.arange(len(keys)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        roots[component] = keys[component].min()
        unvisited &= ~component
    return roots
