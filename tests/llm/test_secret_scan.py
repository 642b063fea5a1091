"""Tests for secret scanning. All credentials in this file are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chaintally.llm.secret_scan import max_window_entropy, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    physical_plan,
    random_text,
    uses_python_udf,
)


def reference_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        " = ",
        ":",
        "'",
        "😀",
        "é",
        "\n",
        " ",
        "AKIA",
        "QWERTY12",
        "deadbeef0123",
        "abc",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)]
    rows += [*EDGE_CASE_ROWS, (9100, "é token=abcdef " * 3000), (9101, "ab" * 20_000)]
    scanned_df = scan_secrets(
        make_documents(spark, rows).withColumn("secrets", F.lit(1))
    )
    result = scanned_df.collect()
    assert len(result) == len(rows)
    for row in result:
        assert [
            tuple(span) for span in row.secrets if "entropy" not in span.kind
        ] == reference_spans(row.text or "")
    assert not uses_python_udf(scanned_df) and "Exchange" not in physical_plan(
        scanned_df
    )


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(3)
    rows = [
        (
            i,
            "".join(
                rng.choices(
                    string.hexdigits[: rng.randint(1, 22)], k=rng.randint(12, 90)
                )
            ),
        )
        for i in range(60)
    ]
    entropy_df = make_documents(spark, rows).select(
        "text", max_window_entropy(F.col("text"), string.hexdigits, 12)
    )
    for text, max_entropy in entropy_df.collect():
        assert max_entropy == pytest.approx(
            max(entropy(text[i : i + 12]) for i in range(len(text) - 11)), abs=1e-9
        )


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    key = "q8Zr2LxV0pWm7KfT5yHc9BdNs3Ue"
    non_secrets = [
        random_text(random.Random(4), 500),
        "getQuickBrownFoxJumpsOverLazyDog",
        "the-quick-brown-fox-jumps-over-2024",
        "123e4567-e89b-12d3-a456-426614174fcb",
        f"{key}EXAMPLE",
        "Q" * 50,
    ]
    docs_df = make_documents(
        spark,
        [
            (0, f"😀 {key}."),
            (1, "A" * 200 + key + "A" * 200),
            *enumerate(non_secrets, 2),
        ],
    )
    actual = {
        row.doc_id: list(map(tuple, row.secrets))
        for row in scan_secrets(docs_df).collect()
        if row.secrets
    }
    assert actual == {0: [("entropy_base64", 2, 30)], 1: [("entropy_base64", 0, 428)]}
    assert scan_secrets(docs_df, allow_list=()).filter("doc_id = 6").first().secrets


def test_detects_keys_with_restricted_alphabets(spark):
    rng = random.Random(5)
    alphabets = [
        letters + string.digits
        for letters in (string.ascii_lowercase, string.ascii_uppercase)
    ]
    alphabets += [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    key_specs = [(alphabet, length) for alphabet in alphabets for length in (20, 32)]
    rows = [
        (i, "".join(rng.choices(spec[0], k=spec[1])))
        for i, spec in enumerate(key_specs)
        for _ in range(200)
    ]
    non_secrets = [
        "internationalization2024",
        "convert_utf8to16be_with_sha256sum",
        "example_k3x9q0w7z5m1v8b2n6c4",
    ]
    result = scan_secrets(
        make_documents(spark, [*rows, *((-1, text) for text in non_secrets)])
    ).collect()
    detection_counts = Counter(row.doc_id for row in result if row.secrets)
    assert all(
        detection_counts[i] >= (190 if length == 20 else 198)
        for i, (_, length) in enumerate(key_specs)
    )
    assert not detection_counts[-1]


def test_empty_table(spark):
    assert scan_secrets(make_documents(spark, [])).collect() == []
