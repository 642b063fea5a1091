"""Hash every word in a batch of texts directly from its bytes, without allocating strings or a word dictionary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chaintally.llm.batches import mix64

# Hashing is vectorized across words, eight bytes per step. The rare words over the limit are hashed individually.
_STEP, _MAX_STEPPED_BYTES = 8, 40

_LOW_BYTE_MASKS = np.array(
    [256**n_bytes - 1 for n_bytes in range(_STEP + 1)], np.uint64
)
_SEED_BY_LENGTH = mix64(np.arange(_MAX_STEPPED_BYTES + 1, dtype=np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts on ASCII whitespace and return the 64-bit word hashes and per-text offsets.

    The hashes of text i are `hashes[offsets[i]:offsets[i + 1]]`. Each hash depends on all bytes of its word and
    nothing else. Null text has no words.
    """
    data, text_offsets = _concat_padded_texts(texts)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = np.ascontiguousarray(word_bounds[::2])
    lengths = word_bounds[1::2] - starts
    uint64_view = np.ndarray(len(data) - _STEP + 1, "<u8", data, strides=(1,))

    def mix_chunk(
        hashes: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            hashes
            ^ uint64_view[positions]
            & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        )

    hashes = mix_chunk(_SEED_BY_LENGTH.take(lengths, mode="clip"), starts, lengths)
    pending = np.flatnonzero(lengths > _STEP)
    for byte_offset in range(_STEP, _MAX_STEPPED_BYTES, _STEP):
        hashes[pending] = mix_chunk(
            hashes[pending],
            starts[pending] + byte_offset,
            lengths[pending] - byte_offset,
        )
        pending = pending[lengths[pending] > byte_offset + _STEP]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, np.searchsorted(starts, text_offsets)


def _concat_padded_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts and their offsets, with a space after each text and `_STEP` more at the end."""
    empty_bytes = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty_bytes, space, null_handling="replace"
    )
    _, offsets_buffer, data_buffer = padded_texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(padded_texts) + 1)
    return (
        np.append(
            np.frombuffer(data_buffer, np.uint8, offsets[-1]),
            np.full(_STEP, ord(" "), np.uint8),
        ),
        offsets,
    )
