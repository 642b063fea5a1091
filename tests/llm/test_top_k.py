from __future__ import annotations

import math
import random

import pytest

from chaintally.llm.top_k import quantize, top_k_search
from tests.llm.corpus import make_documents

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows: list[tuple], query_ids: range, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        query, best_scores = (
            max(vector for vec_id, vector in rows if vec_id == query_id),
            {},
        )
        for vec_id, vector in rows:
            if vec_id != query_id:
                best_scores[vec_id] = max(
                    best_scores.get(vec_id, -math.inf),
                    sum(a * b for a, b in zip(query, vector)),
                )
        ranked = sorted(best_scores.items(), key=lambda entry: (-entry[1], entry[0]))[
            :k
        ]
        neighbors += [(query_id, rank, *entry) for rank, entry in enumerate(ranked, 1)]
    return neighbors


@pytest.mark.parametrize(
    ("magnitude", "n_lists", "block_bytes"),
    [(2, 2, 2**25), (100, 4, 3000), (10**9, 3, 2**25)],
)
def test_search_matches_brute_force(spark, magnitude, n_lists, block_bytes):
    rng = random.Random(magnitude)
    rows = [
        (vec_id, [rng.randint(-magnitude, magnitude) for _ in range(8)])
        for vec_id in range(200)
    ]
    rows += (
        [(vec_id, rows[0][1]) for vec_id in range(200, 300)]
        + [rows[10]] * 9
        + [rows[11]] * 9
    )
    rows += [
        (300, [0] * 8),
        (301, []),
        (302, [magnitude] * 3),
        (303, [1] * 12),
        (12, rows[20][1]),
    ]
    vectors_df = make_documents(
        spark, [*rows, (None, [1] * 8), (310, None), (320, [1, None])], VECTOR_SCHEMA
    )
    neighbors_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, n_lists, block_bytes
    )
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force(
        rows, range(0, 301, 10), 5
    )


def test_returns_all_valid_neighbors_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [-1.0, 0.5]),
        (2, None),
        (3, [math.nan, 0.0]),
        (4, [-math.inf, 0.0]),
        (5, [None, 1.0]),
    ]
    vectors_df = quantize(
        make_documents(spark, rows, "vec_id long, embedding array<float>"), 256
    )
    assert sorted(map(tuple, top_k_search(vectors_df, vectors_df, 5).collect())) == [
        (0, 1, 1, -65664),
        (1, 1, 0, -65664),
    ]


def test_empty_inputs(spark):
    vectors_df = make_documents(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = make_documents(spark, [], VECTOR_SCHEMA)
    assert (
        top_k_search(empty_df, vectors_df, 3).collect()
        == top_k_search(vectors_df, empty_df, 3).collect()
        == []
    )
