"""Tests for URL filtering. All hosts in this file are synthetic."""

from __future__ import annotations

import random

from chaintally.llm.queries import URL_RULES
from chaintally.llm.url_filter import fit_url_model, classify_urls
from tests.llm.corpus import make_documents, physical_plan, random_text

LABELLED_URL_SCHEMA = "url string, blocked boolean"
PAGE_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        (
            "http://a.example.com/de/x://b/c",
            "a.example.com",
            "/de/x://b/c",
            "example.com/de/",
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "ftp://ÉA.org/fr/\n" + "x" * 600_000,
            "Éa.org",
            "/fr/\n" + "x" * 600_000,
            "org/fr/",
            "allow",
        ),
        ("http://planet/", "planet", "/", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    untrained_model = fit_url_model(
        spark.createDataFrame(
            [(None, True), ("http://a.test/", None)], LABELLED_URL_SCHEMA
        )
    )
    classified_df = classify_urls(
        make_documents(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA),
        untrained_model,
        URL_RULES,
    )
    assert [
        tuple(row)
        for row in classified_df.select(
            "url", "host", "path", "rule", "verdict"
        ).collect()
    ] == cases
    assert "Exchange" not in physical_plan(classified_df)
    assert (
        classify_urls(make_documents(spark, [], PAGE_SCHEMA), untrained_model).collect()
        == []
    )
    assert (
        classify_urls(make_documents(spark, [(1, None)], PAGE_SCHEMA), untrained_model)
        .first()
        .block_probability
        == 0.5
    )


def test_model_generalizes_to_unseen_hosts_and_paths(spark):
    rng = random.Random(7)

    def make_example() -> tuple[str, bool]:
        topic = rng.choices(
            ["casino", "pills", "news", "wiki", "shop"], [1, 1, 6, 6, 6]
        )[0]
        path_prefix = rng.choices(["jackpot", "articles", "help"], [1, 9, 9])[0]
        url = f"https://{random_text(rng, 1)}{topic}.test/{path_prefix}/{random_text(rng, 1)}"
        return url, topic in ("casino", "pills") or path_prefix == "jackpot"

    train_df, held_out_df = (
        spark.createDataFrame([make_example() for _ in range(600)], LABELLED_URL_SCHEMA)
        for _ in range(2)
    )
    predictions = classify_urls(
        held_out_df, fit_url_model(train_df, max_labelled=500)
    ).collect()
    assert sum(
        row.blocked == (row.verdict == "block") for row in predictions
    ) >= 0.98 * len(predictions)
