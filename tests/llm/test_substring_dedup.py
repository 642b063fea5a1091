from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm.bwt import (
    merge_transforms,
    find_repeated_ranges,
    build_suffix_array,
)
from chaintally.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    random_text,
)


def repeated_starts(texts: list[bytes], length: int) -> list[list[int]]:
    windows_by_doc = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        [i for i, window in enumerate(windows) if counts[window] > 1]
        for windows in windows_by_doc
    ]


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    result = []
    for (doc_id, _), text, starts in zip(rows, texts, repeated_starts(texts, length)):
        mask = bytearray(len(text))
        for start in starts:
            mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return result


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("a\x00", min_size=1, max_size=40), min_size=1, max_size=7),
    st.integers(1, 13),
)
def test_bwt_repeated_ranges_match_brute_force(texts, length):
    encoded = [text.encode() for text in texts]
    ranges = zip(*find_repeated_ranges(encoded, length))
    actual = {
        (doc_index, start + offset)
        for doc_index, start, count in ranges
        for offset in range(count)
    }
    assert actual == {
        (doc_index, i)
        for doc_index, starts in enumerate(repeated_starts(encoded, length))
        for i in starts
    }


def test_bwt_merge_sorts_suffixes_across_shards():
    rng = np.random.default_rng(14)
    texts = [np.append(rng.integers(1, 4, size), 0) for size in (30, 50, 41)]
    suffix_arrays = [build_suffix_array(text) for text in texts]
    merged = merge_transforms(
        [text[suffix_array - 1] for text, suffix_array in zip(texts, suffix_arrays)], 64
    )
    suffixes = [
        text[start:].tolist()
        for text, suffix_array in zip(texts, suffix_arrays)
        for start in suffix_array
    ]
    assert [suffixes[row] for row in merged.rows] == sorted(suffixes)


@pytest.mark.parametrize(
    ("length", "options"), [(400, {}), (37, {"max_anchor_bytes": 100})]
)
def test_deduplication_matches_brute_force(spark, length, options):
    rng = random.Random(15)
    passage = random_text(rng, 90)
    base_text = random_text(rng, 400)
    long_text = random_text(rng, 15_000)
    texts = [
        *(
            f"{random_text(rng, rng.randint(0, 50))}é{passage}{rng.choice('éè')}{random_text(rng, 9)}"
            for _ in range(60)
        ),
        *(apply_random_edits(rng, base_text, 5) for _ in range(20)),
        *(
            long_text,
            long_text[1000 : 1000 + length],
            long_text[70_000 : 69_999 + length],
            long_text[65_400 : 65_401 + length],
        ),
        *(
            "x" * length,
            "y" * (length + 1),
            "ab" * 4000,
            random_text(rng, 100) * 2,
            long_text[5000:5250],
            long_text[5250:5500],
        ),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(9100, random_text(rng, 100))] * 2]
    result = remove_repeated_substrings(
        make_documents(spark, rows), length, **options
    ).collect()
    actual = (
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduplicated))
        for doc_id, size, spans, deduplicated in result
    )
    assert Counter(actual) == Counter(brute_force(rows, length))


def test_empty_table(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []
