"""Share named arrays between tasks through memory-mapped files in a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from chaintally.llm.batches import lengths_to_offsets, find_run_starts, mix64

# A quarter of the default Linux limit on memory mappings per process (vm.max_map_count).
MAX_MAPPED_FILES = 16_384

_KEYS_PER_SLOT = 8


class ArrayFolder:
    """A directory of array files on a mounted disk, HDFS or an object store. Create one instance per task."""

    def __init__(self, location: str) -> None:
        if not location.startswith("/"):
            location = quote(location.replace("s3a://", "s3://", 1), safe="/:@")
        self._files, self._path = fs.FileSystem.from_uri(location)
        self._mapped: dict[str, dict[str, np.ndarray]] = {}

    def has(self, name: str) -> bool:
        return self._files.get_file_info(f"{self._path}/{name}").is_file

    def write(self, name: str, arrays: Mapping[str, np.ndarray]) -> None:
        """Write the arrays to a file atomically, so task retries are safe."""
        batch = pa.record_batch(
            {
                key: pa.LargeListArray.from_arrays([0, len(values)], values)
                for key, values in arrays.items()
            }
        )
        temp_path = f"{self._path}/{name}.{uuid.uuid4().hex}.draft"
        self._files.create_dir(self._path)
        with self._files.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        self._files.move(temp_path, f"{self._path}/{name}")

    def mapped(self, name: str) -> dict[str, np.ndarray]:
        """Return the file's memory-mapped arrays. Remote files are mapped from an unlinked local copy."""
        if name not in self._mapped:
            if len(self._mapped) == MAX_MAPPED_FILES:
                self._mapped.popitem()
            self._mapped[name] = self._map(f"{self._path}/{name}")
        return self._mapped[name]

    def _map(self, path: str) -> dict[str, np.ndarray]:
        if isinstance(self._files, fs.LocalFileSystem):
            return _mmap_local_arrays(path)
        with tempfile.NamedTemporaryFile() as temp_file:
            fs.copy_files(
                path,
                temp_file.name,
                source_filesystem=self._files,
                destination_filesystem=fs.LocalFileSystem(),
            )
            return _mmap_local_arrays(temp_file.name)


def deduplicate_lookup_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the deduplicated keys, ordered by the keys' high bits, and the inverse mapping.

    Each index is packed into the low bits of its key, since `sort` is much faster than `argsort`.
    Keys that differ only in those bits may not be fully deduplicated, but distinct keys are never merged.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    run_starts = find_run_starts(keys[order])
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(keys))
    )
    return order[run_starts], inverse_indices


def find(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in `lookup_keys` and their corresponding indices in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, lookup_keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    match_indices = in_bounds[
        sorted_keys[positions[in_bounds]] == lookup_keys[in_bounds]
    ]
    return match_indices, positions[match_indices]


def pack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack a set of keys into under 5 bytes each, returning the slot offsets and remainders of their sorted hashes.

    A hash's high bits select its slot, and the next 32 are its remainder. The slot count is chosen to average at most
    8 keys per slot, so the false positive rate of `packed_contains` is at most 1 in 2^29, regardless of set size.
    """
    slot_bits = (len(keys) // _KEYS_PER_SLOT).bit_length()
    slots, remainders = _split_hashes(np.sort(mix64(keys)), slot_bits)
    return (
        lengths_to_offsets(np.bincount(slots, minlength=2**slot_bits)).astype(
            np.min_scalar_type(len(keys))
        ),
        remainders,
    )


def packed_contains(
    slot_offsets: np.ndarray, remainders: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Test each lookup key for membership in a set built by `pack_keys`, using binary search within its slot."""
    if not len(remainders):
        return np.zeros(len(lookup_keys), bool)
    slots, targets = _split_hashes(
        mix64(lookup_keys), (len(slot_offsets) - 2).bit_length()
    )
    positions = slot_offsets[slots].astype(np.int64)
    ends = slot_offsets[slots + 1].astype(np.int64)
    for power in reversed(range(int((ends - positions).max(initial=0)).bit_length())):
        probes = positions + 2**power
        positions = np.where(
            (probes < ends) & (remainders.take(probes, mode="clip") <= targets),
            probes,
            positions,
        )
    return (positions < ends) & (remainders.take(positions, mode="clip") == targets)


def _split_hashes(hashes: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    high_bits = hashes >> np.uint64(32 - slot_bits)
    return (high_bits >> np.uint64(32)).astype(np.int64), high_bits.astype(np.uint32)


def _mmap_local_arrays(path: str) -> dict[str, np.ndarray]:
    """Memory-map a local file's arrays. The arrays keep the mapping alive without an open file descriptor."""
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}
