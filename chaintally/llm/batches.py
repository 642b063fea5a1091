"""Arrow and NumPy helpers for operators that run Python code on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

TEXT_BYTES_PER_BATCH = 4 * 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    encoded = tokens.filter(is_word).dictionary_encode()
    token_offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_offsets[token_offsets]
    )


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = TEXT_BYTES_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield each group's key and batch slices. The input must be sorted by the integer columns `keys`."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*find_run_starts(*key_columns), len(batch)]):
                yield tuple(int(column[start]) for column in key_columns), batch.slice(
                    start, end - start
                )

    for key, group in groupby(
        iter_keyed_slices(), key=lambda keyed_slice: keyed_slice[0]
    ):
        yield key, (batch_slice for _, batch_slice in group)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: BatchFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by `keys`, sort each partition by `keys` and `order`, and stream it through `func`.

    Unlike with `applyInArrow`, a group need not fit in memory. Small output batches are coalesced into larger ones.
    """

    def apply_and_coalesce(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in func(batches):
            buffer.append(batch)
            n_bytes += batch.get_total_buffer_size()
            if n_bytes > TEXT_BYTES_PER_BATCH or len(buffer) == 1024:
                yield pa.concat_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply_and_coalesce, schema)
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine columns of word hashes into one hash per row. The result depends on column order."""
    hashes = columns[0]
    for column in columns[1:]:
        hashes = mix64(hashes) + column
    return mix64(hashes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
