from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from chaintally.llm.components import label_components
from chaintally.llm.jaccard import drop_near_duplicates, find_similar_documents
from chaintally.llm.storage import Workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    connected_components,
    split_lowercase_words,
    random_text,
)


def brute_force(rows: list[tuple], n_words: int, threshold_pct: int) -> list[tuple]:
    docs = [split_lowercase_words(text) for _, text in rows]
    ngrams = [
        {
            tuple(doc[i : i + n_words])
            for i in range(max(len(doc) - n_words + 1, bool(doc)))
        }
        for doc in docs
    ]
    pairs = (
        (a, b) for a, b in combinations(range(len(rows)), 2) if ngrams[a] & ngrams[b]
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(ngrams[a] & ngrams[b])
        >= threshold_pct * len(ngrams[a] | ngrams[b])
    ]
    components = connected_components(range(len(rows)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    min_ids = [
        min(
            (rows[i][0] for i in components[node] if rows[i][0] is not None),
            default=None,
        )
        for node in components
    ]
    return [(rows[i][0], len(ngrams[i]), min_ids[i], degrees[i]) for i in components]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    base = random_text(rng, 150)
    prefix = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    chain = [random_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    short_text = random_text(rng, 12)
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(120)),
        *(f"{prefix} {random_text(rng, rng.randint(0, 20))}" for _ in range(60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)),
        *(random_text(rng, 50) for _ in range(30)),
        *chain,
        *(
            short_text,
            short_text.rsplit(" ", 1)[0],
            long_text,
            apply_random_edits(rng, long_text, 50).upper(),
        ),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base)]


@pytest.mark.parametrize(
    ("n_words", "percent", "sets_per_block"), [(3, 90, 512), (5, 80, 16)]
)
def test_components_and_degrees_match_brute_force(
    spark, rows, n_words, percent, sets_per_block
):
    result_df = find_similar_documents(
        make_documents(spark, rows), n_words, percent / 100, sets_per_block
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force(rows, n_words, percent)
    )


def test_keeps_one_row_per_component(spark, rows):
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (doc_id, _, min_id, _) in zip(rows, brute_force(rows, 5, 80))
        if doc_id == min_id
    }
    assert deduped_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


def test_empty_table(spark):
    assert find_similar_documents(make_documents(spark, [])).collect() == []


def test_long_paths_form_one_component_each(spark):
    edges_df = spark.range(2000).selectExpr("id as left", "id + 2 as right")
    with Workspace(spark) as workspace:
        labels = label_components(edges_df, workspace).rows.collect()
    assert len(labels) == 2002
    assert (
        len({(node % 2, label) for node, label in labels})
        == len({label for _, label in labels})
        == 2
    )
