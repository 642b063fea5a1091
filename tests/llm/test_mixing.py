from __future__ import annotations

import random
from collections import Counter

import pytest

from chaintally.llm.mixing import explode_copies, plan_copies
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    uses_python_udf,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_rate: float
) -> dict:
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        share = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: max_rate * sizes[source]
            for source in uncapped
            if share * weights[source] > max_rate * sizes[source]
        }
        if not newly_capped:
            return capped | {source: share * weights[source] for source in uncapped}
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["b", "B", "a", "é", "z", None], [30, 3, 12, 9, 6, 5], k=3000)
    regular_rows = [
        (doc_id, random_text(rng, rng.randint(1, 30)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        *((*row, "a") for row in EDGE_CASE_ROWS),
        (9100, None, "without words"),
    ]


def test_targets_match_water_filling_and_are_met_within_tolerance(spark, rows):
    plan_df = plan_copies(
        make_documents(spark, rows, SCHEMA), (5, 2, 1), budget=1.5, max_rate=2
    )
    actual = plan_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )

    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        rows
    )
    for row in actual:
        assert (row.size, row.source_size, row["a.b"]) == (
            len(split_words(row.text)),
            sizes[row.source],
            "extra",
        )
        assert row.target == pytest.approx(targets[row.source])
        assert int(row.rate) <= row.copies <= min(int(row.rate) + 1, 2)
        sampled_sizes[row.source] += row.size * row.copies
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)
    assert not uses_python_udf(plan_df)


def test_mix_is_independent_of_partitioning(spark, rows):
    docs_df = make_documents(spark, rows, SCHEMA)
    mixes = [
        explode_copies(plan_copies(df, {"a": 1, None: 1}, max_rate=9))
        for df in (docs_df, docs_df.repartition(5))
    ]
    first, second = (
        Counter(map(tuple, mix_df.select("doc_id", "source", "copy").collect()))
        for mix_df in mixes
    )
    assert first == second
    assert {source for _, source, _ in first} == {"a", None}
    assert max(copy for _, _, copy in first) >= 5


def test_empty_table(spark):
    assert (
        explode_copies(plan_copies(make_documents(spark, [], SCHEMA), (1,))).count()
        == 0
    )
