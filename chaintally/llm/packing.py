"""Pack examples into training sequences subject to token, segment and loss-token limits.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chaintally.llm.batches import limit_batch_bytes
from chaintally.llm.tokenizing import TextEncoder, is_word_level_tokenizer

_PIECES_PER_BATCH = 1024

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass(frozen=True)
class Piece:
    """A slice of an example's token `ids` at offset `start`. The example's first `prompt_tokens` are loss-masked."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    doc_tokens: int
    prompt_tokens: int

    @property
    def free_tokens(self) -> int:
        return min(len(self.ids), max(0, self.prompt_tokens - self.start))

    @property
    def demand(self) -> tuple[int, int, int]:
        """The capacity this piece requires, as (tokens, segments, loss tokens)."""
        return len(self.ids), 1, len(self.ids) - self.free_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix that fits both limits and the remainder."""
        length = min(max_tokens, self.free_tokens + max_loss_tokens)
        return replace(self, ids=self.ids[:length]), replace(
            self, ids=self.ids[length:], start=self.start + length
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    max_gap: int | None = None,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenize `examples(doc_id, text, ...)` and assign every token to exactly one piece of one sequence.

    An example consists of its prompt tokens (if `prompt_column` is given), its text tokens and `end_id`. Only
    prompt tokens are masked from the loss. An example is split only if it exceeds a limit on its own or, when
    `max_gap` is set, to fill a sequence that would otherwise need more than `max_gap` padding tokens.

    Returns one row per piece: `doc_id`, `start` within the example, `length`, `loss_tokens`, the example's
    `doc_tokens`, `sequence_id`, `offset` within the sequence (contiguous from 0), and `ids` as little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Each partition is streamed through a pool of `pool_size` pieces, so there is no shuffle, memory is bounded,
    and failed tasks can safely be retried. A null text or prompt is treated as empty, duplicate rows are packed
    once per occurrence, and other columns are ignored. Empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    is_word_level = is_word_level_tokenizer(tokenizer_json)
    eos_ids = np.array([end_id], np.uint32)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = TextEncoder(tokenizer_json, is_word_level)
        for batch in limit_batch_bytes(limit_batch_bytes(batches), "prompt"):
            prompts = encoder.encode(batch["prompt"])
            texts = encoder.encode(batch["text"])
            for doc_id, prompt_ids, text_ids in zip(
                batch["doc_id"].to_pylist(), prompts, texts
            ):
                ids = np.concatenate([prompt_ids, text_ids, eos_ids])
                yield Piece(doc_id, ids, 0, len(ids), len(prompt_ids))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(
            tokenize_batches(batches), limits, max_gap, pool_size
        )
        rows = _iter_piece_rows(
            sequences, first_id=TaskContext.get().partitionId() << 32
        )
        while chunk := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_PIECE_SCHEMA
            )

    prompt = F.col(prompt_column) if prompt_column else F.lit("")
    input_df = examples.select(
        F.col("doc_id").cast("long"),
        prompt.cast("string").alias("prompt"),
        F.col("text").cast("string"),
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def fill_sequences(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    max_gap: int | None,
    pool_size: int,
) -> Iterator[list[Piece]]:
    """Pack one sequence at a time from a pool of pieces, refilling the pool after each sequence.

    Among the pieces that fit, pick the one whose demand has the largest dot product with the remaining
    capacity, both normalized by the limits. Ties go to the lowest pool slot.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pending_pieces = _split_to_limits(examples, limits)
    pool: dict[int, Piece] = {}
    demands = np.zeros((3, pool_size))
    while True:
        for slot, piece in zip(
            np.flatnonzero(demands[1] == 0).tolist(), pending_pieces
        ):
            pool[slot], demands[:, slot] = piece, piece.demand
        if not pool:
            return
        sequence, remaining = [], capacity.copy()
        while pool and remaining[0] and remaining[1]:
            scores = (remaining / capacity**2) @ demands
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            slot = int(feasible_scores.argmax())
            if feasible_scores[slot]:
                piece, demands[:, slot] = pool.pop(slot), 0
            elif max_gap is not None and remaining[0] > max_gap and remaining[2]:
                slot = int(scores.argmax())
                piece, pool[slot] = pool[slot].cut(int(remaining[0]), int(remaining[2]))
                demands[:, slot] = pool[slot].demand
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
        yield sequence


def _split_to_limits(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield piece


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            length, _, loss_tokens = piece.demand
            ids = piece.ids.astype("<u4").tobytes()
            yield piece.doc_id, piece.start, length, loss_tokens, piece.doc_tokens, sequence_id, offset, ids
            offset += length
