"""Executor-side n-gram counting and storage keys for a Kneser-Ney model.

A batch of n-grams is a matrix with one column per n-gram. The rows hold the word hashes, then the Kneser-Ney count
(the raw count at the highest order, the number of distinct preceding words at lower orders), then the raw count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.batches import (
    limit_batch_bytes,
    find_run_starts,
    mix64,
    hash_sequences,
    iter_sorted_groups,
)
from chaintally.llm.hash_arrays import ArrayFolder, pack_keys
from chaintally.llm.word_hashes import word_hashes

NGRAMS_SCHEMA = "shard long, grams binary"

# To limit shuffle disk usage, the corpus is counted in passes (waves), split by the hash prefix of the last context
# word. Waves shrink as the stored model grows, so their combined disk usage stays roughly constant.
WAVE_BITS = 4
WAVES = tuple(range(start, end) for start, end in pairwise((0, 5, 9, 12, 14, 16)))

_START, _END = mix64(np.array([1, 2], np.uint64))
_WAVE_SHIFT = np.uint64(64 - WAVE_BITS)
_CONTEXT_ONLY_BITS = 24
_MIN_NGRAMS_PER_MERGE = 3_000_000


@dataclass(frozen=True)
class ShardLayout:
    """Storage layout of a model's arrays. Each order is range-partitioned by key into 2^shard_bits sorted files."""

    folder: str
    shard_bits: int

    @classmethod
    def for_shards(cls, folder: str, n_shards: int) -> ShardLayout:
        return cls(
            folder, min(max((n_shards - 1).bit_length(), WAVE_BITS), _CONTEXT_ONLY_BITS)
        )

    def shard_slices(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield each shard id with its slice of `keys`, which must be sorted."""
        shards = keys >> np.uint64(64 - self.shard_bits)
        for start, end in pairwise([*find_run_starts(shards), len(keys)]):
            yield int(shards[start]), slice(start, end)


def shard_file_name(order: int, shard: int) -> str:
    return f"{order}-grams-{shard:08}.arrow"


def token_windows(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return sliding windows of token hashes as `order` parallel arrays, along with each text's offset.

    The last array holds each token and the others hold its preceding context. A text's tokens are its
    ASCII-lowercased words followed by an end marker. Contexts are left-padded with start markers.
    """
    hashes, word_offsets = word_hashes(pc.ascii_lower(texts))
    offsets = word_offsets + np.arange(len(word_offsets))
    windows = [np.insert(hashes, word_offsets[1:], _END)]
    while len(windows) < order:
        previous_tokens = np.roll(windows[0], 1)
        previous_tokens[offsets[:-1]] = _START
        windows.insert(0, previous_tokens)
    return windows, offsets


def context_keys(context: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Hash each context to a key whose leading bits determine its wave."""
    return context[-1] >> _WAVE_SHIFT << _WAVE_SHIFT | hash_sequences(
        context
    ) >> np.uint64(WAVE_BITS)


def ngram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute n-gram keys. Each shares a prefix with its context key, so both map to the same shard."""
    return contexts ^ tokens >> np.uint64(_CONTEXT_ONLY_BITS)


def count_wave(
    layout: ShardLayout, order: int, wave: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each batch that belong to `wave`, and partition them by shard."""
    for batch in limit_batch_bytes(batches):
        windows, _ = token_windows(batch["text"], order)
        hash_prefixes = windows[-2] >> _WAVE_SHIFT
        indices = np.flatnonzero(
            (hash_prefixes >= wave.start) & (hash_prefixes < wave.stop)
        )
        ones = np.ones(len(indices), np.uint64)
        yield from _partition_by_shard(
            layout, np.stack([*(hashes[indices] for hashes in windows), ones, ones])
        )


def store_shards(
    layout: ShardLayout, order: int, min_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate and write each shard. Yield each n-gram's suffix as one continuation count for the next lower order."""
    folder = ArrayFolder(layout.folder)
    for (shard,), shard_batches in iter_sorted_groups(batches, "shard"):
        buffer = []
        remaining_capacity = _MIN_NGRAMS_PER_MERGE
        for blob in (
            blob for batch in shard_batches for blob in batch["grams"].to_pylist()
        ):
            buffer.append(np.frombuffer(blob, "<u8").reshape(order + 2, -1))
            remaining_capacity -= buffer[-1].shape[1]
            if remaining_capacity < 0:
                buffer = [_sum_counts_by_key(np.hstack(buffer))[1]]
                remaining_capacity = max(_MIN_NGRAMS_PER_MERGE, buffer[0].shape[1])
        buffer = np.hstack(buffer)
        keys, ngrams = _sum_counts_by_key(buffer)
        del buffer
        folder.write(
            shard_file_name(order, shard), build_shard_arrays(keys, ngrams, min_count)
        )
        if order > 1:
            ngrams[-2] = 1
            yield from _partition_by_shard(layout, ngrams[1:])


def build_shard_arrays(
    keys: np.ndarray, ngrams: np.ndarray, min_count: int
) -> dict[str, np.ndarray]:
    """Build one shard's arrays: n-grams with count >= `min_count`, their contexts, and a `tally` of all n-grams.

    Most n-grams of two or more words are singletons (count 1). They are packed into a set without counts.
    Contexts with a total of 1 are omitted, because their presence can be inferred from the next lower order.

    `tally` holds the counts of counts (1 to 4, and 5 or more), then the sums of the Kneser-Ney and raw counts.
    """
    counts, occurrences = ngrams[-2:].astype(np.int64)
    count_stats = np.append(
        np.bincount(np.minimum(counts, 5), minlength=6)[1:],
        [counts.sum(), occurrences.sum()],
    )
    if len(ngrams) == 3:
        return {
            "keys": keys,
            "counts": _downcast_counts(counts),
            "occurrences": _downcast_counts(occurrences),
            "tally": count_stats,
        }
    is_retained = counts >= min_count
    is_repeated = is_retained & (counts > 1)
    slot_starts, remainders = pack_keys(keys[is_retained & (counts == 1)])
    return {
        "keys": keys[is_repeated],
        "counts": _downcast_counts(counts[is_repeated]),
        "single_starts": slot_starts,
        "single_remainders": remainders,
        "tally": count_stats,
        **_build_context_arrays(context_keys(ngrams[:-3]), counts, is_retained),
    }


def _build_context_arrays(
    contexts: np.ndarray, counts: np.ndarray, is_retained: np.ndarray
) -> dict[str, np.ndarray]:
    """Aggregate by context: `total` and `pruned` counts, and the number of retained n-grams with count 1, 2 and 3+."""
    sort_indices = np.argsort(contexts, kind="stable")
    contexts, counts, is_retained = (
        contexts[sort_indices],
        counts[sort_indices],
        is_retained[sort_indices],
    )
    starts = find_run_starts(contexts)
    bucket_masks = {
        f"n_{count}": is_retained & (np.minimum(counts, 3) == count)
        for count in (1, 2, 3)
    }
    measures = {"total": counts, "pruned": counts * ~is_retained, **bucket_masks}
    sums = {
        name: np.add.reduceat(values, starts, dtype=np.int64)
        for name, values in measures.items()
    }
    should_store = sums["total"] > np.maximum(sums["pruned"], 1)
    context_stats = {
        name: _downcast_counts(values[should_store]) for name, values in sums.items()
    }
    return {"contexts": contexts[starts[should_store]], **context_stats}


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _sum_counts_by_key(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their n-grams, with counts summed per key."""
    keys = (
        ngram_keys(context_keys(ngrams[:-3]), ngrams[-3])
        if len(ngrams) > 3
        else ngrams[0]
    )
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys[sort_indices])
    unique_indices = sort_indices[starts]
    counts = np.add.reduceat(ngrams[-2:].take(sort_indices, axis=1), starts, axis=1)
    return keys[unique_indices], np.vstack(
        [ngrams[:-2].take(unique_indices, axis=1), counts]
    )


def _partition_by_shard(
    layout: ShardLayout, ngrams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    keys, ngrams = _sum_counts_by_key(ngrams)
    shard_blobs = {
        shard: ngrams[:, key_slice].astype("<u8").tobytes()
        for shard, key_slice in layout.shard_slices(keys)
    }
    if shard_blobs:
        yield pa.record_batch(
            {"shard": list(shard_blobs), "grams": list(shard_blobs.values())}
        )
