from __future__ import annotations

import random
from collections import Counter

import numpy as np

from chaintally.llm.decision_list import first_matching_rule, learn_rules
from chaintally.llm.quality import QualityModel, fit_quality_model, classify_quality
from chaintally.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    physical_plan,
    random_text,
    uses_python_udf,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def reference_statistics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "b ",
        "c ",
        "d ",
        "e ",
        "f ",
        "#é ",
        "<|>",
        "😀",
        "\n",
        "\n",
        "\r\n",
        " \t",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 200))))
        for doc_id in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (9100, "a a a a"),
        (9101, random_text(rng, 30_000) + " a b c" * 20_000),
    ]
    classified_df = classify_quality(make_documents(spark, rows), QualityModel())
    result = classified_df.collect()
    assert len(result) == len(rows)
    for row in result:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == reference_statistics(row.text or "")
        assert (row.kept, row.rule, row["a.b"]) == (not row.base_failed, None, "extra")
    assert not uses_python_udf(classified_df) and "Exchange" not in physical_plan(
        classified_df
    )


def test_rules_recover_decision_regions_from_noisy_labels(spark):
    rng = np.random.default_rng(6)
    x, y, z = rng.random((3, 4000))
    true_labels = (x > 0.85) | ((y <= 0.3) & (z > 0.6))
    noisy_labels = true_labels ^ (rng.random(4000) < 0.02)
    rules = learn_rules(
        {"x": x[:3000], "y": y[:3000], "z": z[:3000]}, noisy_labels[:3000]
    )
    held_out_df = spark.createDataFrame(
        list(zip(*(column[3000:].tolist() for column in (x, y, z)))), ["x", "y", "z"]
    )
    predicted = [
        row[0] is not None
        for row in held_out_df.select(first_matching_rule(rules)).collect()
    ]
    assert np.mean(predicted == true_labels[3000:]) > 0.98
    assert len(rules) <= 8


def test_learns_separate_rule_for_rare_positive_subgroup():
    common, rare = np.random.default_rng(7).random((2, 10_000))
    common[:1950] += 2
    rare[1950:2000] += 2
    rules = learn_rules({"common": common, "rare": rare}, np.arange(10_000) < 2000)
    assert [[condition.statistic for condition in rule] for rule in rules] == [
        ["common"],
        ["rare"],
    ]


def test_learning_continues_after_low_precision_rule():
    indices = np.arange(3000)
    weak, strong = indices < 600, indices >= 2970
    rules = learn_rules(
        {"vague": weak.astype(float), "clear": strong.astype(float)},
        (indices < 400) | strong,
    )
    assert [list(map(str, rule)) for rule in rules] == [["clear > 0.5"]]


def test_random_labels_produce_no_rules():
    x, y, z, noise = np.random.default_rng(8).random((4, 2000))
    assert learn_rules({"x": x, "y": y, "z": z}, noise < 0.1) == []


def test_held_out_predictions_match_labels(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    classified_df = classify_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("not base_failed")
    by_label_df = (
        classified_df.selectExpr("quality", "toxic", "int(kept) as kept")
        .groupBy("quality", "toxic")
        .avg("kept")
    )
    keep_rates = {
        (quality, toxic): rate for quality, toxic, rate in by_label_df.collect()
    }
    assert keep_rates[1, 0] > 0.99
    assert keep_rates[0, 0] < 0.03 and keep_rates[1, 1] < 0.1


def test_missing_and_null_labels_produce_no_rules(spark):
    labels_df = spark.createDataFrame(
        [(None, 0, 1), (9004, None, None), (9005, 1, None), (9001, 1, 0)], LABEL_SCHEMA
    )
    assert not fit_quality_model(make_documents(spark, EDGE_CASE_ROWS), labels_df).rules
    empty_df = make_documents(spark, [])
    assert (
        classify_quality(
            empty_df, fit_quality_model(empty_df, labels_df.limit(0))
        ).collect()
        == []
    )
