"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, PODC 2004).

The dimensions are split into m slices. For a given query, the inner products over one slice of one block of rows
form a local score list, and a row's total score is the sum of its m partial scores.

1. Compute total scores for the top entries of every list. The k-th highest is a lower bound (cutoff) for the result.
2. Broadcast the cutoff. A row can only meet it with a partial score of at least cutoff / m, so prune all other rows.
3. Look up the candidates' remaining partial scores and rank the rows that meet the cutoff.

All partial scores of a row are computed in the same task, so the lookups need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.batches import find_run_starts
from chaintally.llm.storage import Workspace, materialize, partition_count
from chaintally.runtime import union_all

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SCORES_PER_TILE = 2**18


class ScoreEntries(NamedTuple):
    """Scores of (query, row) pairs. `query` holds indices into the query block."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class QueryBlock(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


# Maps a tile's score lists [slice, query, row], query indices and row IDs to the entries to emit.
ScanPhase = Callable[[np.ndarray, np.ndarray, np.ndarray], ScoreEntries]


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows whose embedding is null or contains a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    )
    vector_expr = (
        f"transform(embedding, x -> floor({int(scale)} * double(x))) as vector"
    )
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    n_lists: int = 2,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Return each query's top `k` corpus rows by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have `vec_id` and an integer array `vector`. Rows with the query's own ID are excluded. Ties are
    broken by ascending ID, and all rows are returned if there are fewer than `k`. Rows with a null ID, vector or
    component are dropped. Shorter vectors are zero-padded. Duplicate corpus IDs keep their highest score, and
    duplicate query IDs keep their greatest vector. Scores are clamped to the range of a long. Other columns are
    ignored, and empty input returns no rows.

    Queries are counted and broadcast in blocks of about `block_bytes`. The corpus is scanned twice per block and
    never shuffled. Each task emits at most `k` entries per query, regardless of ties.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and n_lists must be at least 1")
    spark = corpus.sparkSession
    corpus = _select_valid_vectors(corpus)
    results = []
    with Workspace(spark) as workspace:
        unique_queries = workspace.store(
            _select_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        n_dims = unique_queries.rows.agg(F.max(F.size("vector"))).first()[0] or 0
        n_blocks = partition_count(
            unique_queries.n_rows * 8 * (n_dims + 3 * k), block_bytes
        )
        for block in range(n_blocks):
            table = (
                unique_queries.rows.filter(
                    F.pmod(F.xxhash64("vec_id"), n_blocks) == block
                )
                .toArrow()
                .sort_by("vec_id")
            )
            vectors = _vectors_to_matrix(table["vector"].combine_chunks(), n_dims)
            results.append(
                _search_block(
                    QueryBlock(table["vec_id"].to_numpy(), vectors), corpus, k, n_lists
                )
            )
    return union_all(results)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        "vec_id is not null and forall(vector, x -> x is not null)"
    )
    return valid_vectors.selectExpr(
        "cast(vec_id as long) as vec_id", "cast(vector as array<long>) as vector"
    )


def _search_block(
    block: QueryBlock, corpus: DataFrame, k: int, n_lists: int
) -> DataFrame:
    sc = corpus.sparkSession.sparkContext
    queries = sc.broadcast(tuple(block))

    def scan_and_rank(phase: ScanPhase) -> DataFrame:
        candidates = corpus.mapInArrow(
            partial(_scan_partition, queries, phase, k, n_lists),
            "query_id long, vec_id long, score long",
        )
        max_scores = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return max_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    kth_results = (
        scan_and_rank(partial(_score_list_heads, k + 1))
        .filter(F.col("rank") == k)
        .toArrow()
    )
    cutoff_scores = np.full(len(block.ids), _LOWEST)
    cutoff_scores[np.searchsorted(block.ids, kth_results["query_id"].to_numpy())] = (
        kth_results["score"].to_numpy()
    )
    cutoffs = sc.broadcast(cutoff_scores)
    result = materialize(scan_and_rank(partial(_filter_by_cutoff, cutoffs))).rows
    queries.destroy()
    cutoffs.destroy()
    return result


def _scan_partition(
    queries: Broadcast,
    phase: ScanPhase,
    k: int,
    n_lists: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run `phase` on every tile of a partition and yield the top `k` entries per query."""
    query_ids, query_vectors = queries.value
    top_entries = ScoreEntries(*np.empty((3, 0), np.int64))
    for batch in filter(len, batches):
        row_ids = batch["vec_id"].to_numpy()
        row_vectors = _vectors_to_matrix(batch["vector"], query_vectors.shape[1])
        exact_dtype = (
            float
            if _max_abs_value(query_vectors)
            * _max_abs_value(row_vectors)
            * query_vectors.shape[1]
            * n_lists
            < 2**53
            else object
        )
        row_slices = np.array_split(row_vectors.T.astype(exact_dtype), n_lists)
        candidates = [top_entries]
        for tile in np.array_split(
            np.arange(len(query_ids)),
            partition_count(len(query_ids) * len(row_vectors), _SCORES_PER_TILE),
        ):
            query_slices = np.array_split(
                query_vectors[tile].astype(exact_dtype), n_lists, axis=1
            )
            entries = phase(
                np.stack(
                    [left @ right for left, right in zip(query_slices, row_slices)]
                ),
                tile,
                row_ids,
            )
            not_self_match = entries.vec_id != query_ids[entries.query]
            candidates.append(
                _top_k_per_query(
                    ScoreEntries(*(column[not_self_match] for column in entries)), k
                )
            )
        top_entries = _top_k_per_query(
            ScoreEntries(*map(np.concatenate, zip(*candidates))), k
        )
    yield pa.record_batch(
        {
            "query_id": query_ids[top_entries.query],
            "vec_id": top_entries.vec_id,
            "score": top_entries.score,
        }
    )


def _score_list_heads(
    length: int, lists: np.ndarray, tile: np.ndarray, row_ids: np.ndarray
) -> ScoreEntries:
    length = min(length, len(row_ids))
    top_indices = np.argpartition(lists, -length, axis=2)[:, :, -length:]
    query_indices = np.indices(top_indices.shape)[1].ravel()
    row_indices = top_indices.ravel()
    return ScoreEntries(
        tile[query_indices],
        row_ids[row_indices],
        _sum_partial_scores(lists, query_indices, row_indices),
    )


def _filter_by_cutoff(
    cutoffs: Broadcast, lists: np.ndarray, tile: np.ndarray, row_ids: np.ndarray
) -> ScoreEntries:
    cutoff = cutoffs.value[tile, None]
    threshold = (cutoff // len(lists)).astype(lists.dtype)
    query_indices, row_indices = np.nonzero(
        (lists >= threshold).any(axis=0) | (cutoff == _LOWEST)
    )
    scores = _sum_partial_scores(lists, query_indices, row_indices)
    meets_cutoff = scores >= cutoff[query_indices, 0]
    return ScoreEntries(
        tile[query_indices[meets_cutoff]],
        row_ids[row_indices[meets_cutoff]],
        scores[meets_cutoff],
    )


def _sum_partial_scores(
    lists: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    return np.clip(
        lists[:, query_indices, row_indices].sum(axis=0), _LOWEST, _HIGHEST
    ).astype(np.int64)


def _top_k_per_query(entries: ScoreEntries, k: int) -> ScoreEntries:
    """Return the `k` highest-scoring entries per query, deduplicated by vector ID."""
    query_indices, vec_ids, scores = entries
    order = np.lexsort((~scores, vec_ids, query_indices))
    order = order[find_run_starts(query_indices[order], vec_ids[order])]
    order = order[np.lexsort((~scores[order], query_indices[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(
        query_indices[order], query_indices[order]
    )
    return ScoreEntries(*(column[order[ranks < k]] for column in entries))


def _vectors_to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to `n_dims` components.

    Truncation is safe because components beyond the longest query would only be multiplied by zero.
    """
    vectors = pc.list_slice(vectors, 0, max(n_dims, 1))
    matrix = np.zeros((len(vectors), max(n_dims, 1)), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
