"""Find repeated substrings by merging per-shard Burrows-Wheeler transforms (BWTs).

Each shard sorts only its own suffixes. The merged order interleaves the per-shard orders and is refined iteratively
(Holt and McMillan, 2014), tracking the common prefix lengths of adjacent suffixes (Egidi and Manzini, 2017). Here a
pass can double the comparison depth instead of adding one symbol, so depth 400 takes ten passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chaintally.llm.batches import lengths_to_offsets, find_run_starts

# Byte values are offset to reserve symbols for the end-of-shard and end-of-string sentinels.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


class MergedSuffixes(NamedTuple):
    """BWT row indices in merged order, with rows numbered consecutively across shards.

    `common[i]` is the longest common prefix (LCP) length of the suffixes at positions i - 1 and i,
    rounded down to a depth reached by a merge pass.
    """

    rows: np.ndarray
    common: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique smallest symbol."""
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | np.roll(symbols, -shift)
    suffix_array = np.arange(len(symbols))
    positions = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int64)
    depth = _SYMBOLS_PER_KEY
    while len(positions):
        order = np.argsort(keys)
        suffix_array[positions] = tied_suffixes = suffix_array[positions][order]
        rank[tied_suffixes], is_tied = _find_key_runs(keys[order], positions)
        positions = positions[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + depth]
        depth = 2 * depth
    return suffix_array


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Merge the suffixes of all shards by their first `depth` symbols, using only the BWTs.

    Suffixes with an equal prefix so far form a block. Each pass sorts a block by the block id of the suffix that
    follows that prefix. Every shard is already in that order, so the stable sort only merges one run per
    shard. Singleton blocks are fully sorted and are skipped in later passes.
    """
    shard_offsets = lengths_to_offsets([len(transform) for transform in transforms])
    successor = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, shard_offsets)
        ]
    )
    first_symbol = np.concatenate(transforms)[successor].astype(np.int64)
    interleave, block_ids, lcp = (
        np.zeros(shard_offsets[-1], np.int64) for _ in range(3)
    )
    rows = positions = np.arange(shard_offsets[-1])
    is_active = np.ones(shard_offsets[-1], bool)
    lookahead, current_depth = rows, 0
    for step in _plan_depth_steps(depth):
        secondary_keys = (first_symbol if step == 1 else block_ids)[lookahead[rows]]
        keys = block_ids[rows] << 32 | secondary_keys
        order = np.argsort(keys, kind="stable")
        interleave[positions] = merged_rows = rows[order]
        run_starts, is_tied = _find_key_runs(keys[order], positions)
        block_ids[merged_rows], is_active[merged_rows[~is_tied]] = run_starts, False
        lookahead = (successor if step == 1 else lookahead)[lookahead]
        current_depth = current_depth + step
        lcp[positions[run_starts != positions]] = current_depth
        rows = rows[is_active[rows]]
        positions = positions[is_tied]
    return MergedSuffixes(interleave, lcp)


def find_repeated_ranges(
    strings: Sequence[bytes], length: int, n_shards: int = 4
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the substrings of `length` bytes that occur more than once in `strings`.

    Return runs of consecutive start offsets as three arrays: string index, first offset and run length.
    """
    shards = [
        range(shard, len(strings), n_shards)
        for shard in range(min(n_shards, len(strings)))
    ]
    texts = [
        _encode_shard_text([strings[index] for index in shard]) for shard in shards
    ]
    suffix_arrays = [build_suffix_array(text) for text in texts]
    merged = merge_transforms(
        [text[suffix_array - 1] for text, suffix_array in zip(texts, suffix_arrays)],
        length,
    )

    is_repeated = merged.common >= length
    is_repeated[:-1] |= is_repeated[1:]
    shard_offsets = lengths_to_offsets([len(text) for text in texts])
    positions = np.concatenate(
        [
            suffix_array + offset
            for suffix_array, offset in zip(suffix_arrays, shard_offsets)
        ]
    )
    positions = np.sort(positions[merged.rows[is_repeated]])

    input_indices = np.concatenate(shards)
    offsets = lengths_to_offsets([len(strings[index]) + 1 for index in input_indices])
    string_ids = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + length < offsets[string_ids + 1]
    positions = positions[in_bounds]
    string_ids = string_ids[in_bounds]
    runs = find_run_starts(positions - np.arange(len(positions)))
    return (
        input_indices[string_ids[runs]],
        positions[runs] - offsets[string_ids[runs]],
        np.diff(runs, append=len(positions)),
    )


def _encode_shard_text(strings: Sequence[bytes]) -> np.ndarray:
    symbols = (
        np.frombuffer(b" ".join([*strings, b""]), np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    symbols[np.cumsum([len(string) + 1 for string in strings]) - 1] = _SEPARATOR
    symbols[-1] = _END
    return symbols


def _plan_depth_steps(depth: int) -> list[int]:
    """Return step sizes that sum to `depth`. Each step adds one symbol or doubles the current depth."""
    if depth == 0:
        return []
    return (
        [*_plan_depth_steps(depth - 1), 1]
        if depth % 2
        else [*_plan_depth_steps(depth // 2), depth // 2]
    )


def _find_key_runs(
    sorted_keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each key, return the start position of its run of equal keys and whether the key is duplicated."""
    run_starts = find_run_starts(sorted_keys)
    run_lengths = np.diff(run_starts, append=len(sorted_keys))
    return np.repeat(positions[run_starts], run_lengths), np.repeat(
        run_lengths > 1, run_lengths
    )
