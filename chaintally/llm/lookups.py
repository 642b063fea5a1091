"""Lookups in sharded arrays too large to memory-map in every task. Keys are shuffled to the shards, and results back.

A request is a uint64 matrix with one column per key. Its first row holds the keys, sorted by their leading bits.
A response is a float64 matrix with one column for each column of its request.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chaintally.llm.batches import (
    limit_batch_bytes,
    map_groups,
    lengths_to_offsets,
    find_run_starts,
    iter_sorted_groups,
)
from chaintally.llm.hash_arrays import deduplicate_lookup_keys

# A message holds a slice of a request or response, or the serialized input batch when its topic is 0.
_MESSAGE_SCHEMA = "topic long, place long, batch long, content binary"

_REQUEST_BYTES_PER_STEP = 16 * 2**20


def map_with_lookups(
    texts: DataFrame,
    build_requests: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    lookup: Callable[[int, np.ndarray], np.ndarray],
    finalize: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch],
    schema: StructType,
    shard_bits: int,
) -> DataFrame:
    """Call `finalize` on each batch of `texts` and the responses to its requests, each of which must be non-empty.

    Request n has topic n. A single task calls `lookup` for all keys of a topic that share their leading `shard_bits`.
    """

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(
            limit_batch_bytes(batches), TaskContext.get().partitionId() << 32
        ):
            content = (
                batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()
            )
            batch_id = xxhash.xxh3_64_intdigest(content, batch_index) >> 1
            yield _build_message_batch(0, [batch_id], [batch_id], [content])
            for topic, request in enumerate(build_requests(batch), 1):
                shard_ids = (request[0] >> np.uint64(64 - shard_bits)).astype(np.int64)
                starts = find_run_starts(shard_ids)
                yield _build_message_batch(
                    topic,
                    shard_ids[starts],
                    [batch_id] * len(starts),
                    _serialize_matrix_slices(request, [*starts, len(shard_ids)]),
                )

    def serve_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (topic, _), group in iter_sorted_groups(batches, "topic", "place"):
            if not topic:
                yield from group
                continue
            for messages in limit_batch_bytes(
                group, "content", _REQUEST_BYTES_PER_STEP
            ):
                parts = [
                    _deserialize_matrix(content, "<u8")
                    for content in messages["content"].to_pylist()
                ]
                request = np.hstack(parts)
                key_indices, inverse_indices = deduplicate_lookup_keys(request[0])
                responses = lookup(topic, request.take(key_indices, axis=1)).take(
                    inverse_indices, axis=1
                )
                contents = _serialize_matrix_slices(
                    responses, lengths_to_offsets([part.shape[1] for part in parts])
                )
                yield _build_message_batch(
                    topic, messages["place"], messages["batch"], contents
                )

    def finalize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in iter_sorted_groups(batches, "batch"):
            (serialized_batch,), *topics = (
                [
                    content
                    for messages in topic
                    for content in messages["content"].to_pylist()
                ]
                for _, topic in iter_sorted_groups(group, "topic")
            )
            responses = [
                np.hstack([_deserialize_matrix(content, "<f8") for content in contents])
                for contents in topics
            ]
            del topics
            yield finalize(
                pa.ipc.open_stream(serialized_batch).read_next_batch(), responses
            )

    responses_df = map_groups(
        texts.mapInArrow(emit_requests, _MESSAGE_SCHEMA),
        ["topic", "place"],
        serve_requests,
        _MESSAGE_SCHEMA,
    )
    return map_groups(
        responses_df,
        ["batch"],
        finalize_batches,
        schema.toDDL(),
        order=["topic", "place"],
    )


def _build_message_batch(
    topic: int,
    shard_ids: Iterable[int],
    batch_ids: Iterable[int],
    contents: list[bytes],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "topic": [topic] * len(contents),
            "place": shard_ids,
            "batch": batch_ids,
            "content": contents,
        }
    )


def _serialize_matrix_slices(matrix: np.ndarray, offsets: Iterable[int]) -> list[bytes]:
    """Serialize the columns between consecutive offsets, appending the row count to each slice as one byte."""
    return [
        matrix[:, start:end].tobytes() + bytes([len(matrix)])
        for start, end in pairwise(offsets)
    ]


def _deserialize_matrix(content: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(content, dtype, len(content) // 8).reshape(content[-1], -1)
