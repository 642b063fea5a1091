from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chaintally.llm import language_model
from chaintally.llm.hash_arrays import (
    pack_keys,
    packed_contains,
    deduplicate_lookup_keys,
)
from chaintally.llm.language_model import (
    FALLBACK_DISCOUNTS,
    fit_kneser_ney,
    score_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    split_lowercase_words,
    uses_python_udf,
)

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int, min_count: int) -> None:
        self.order, self.min_count = order, min_count
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.occurrences = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimated = [
                n[k] * n[k + 1]
                and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[length] = (
                estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.discounted = {
            context: self.discount(context) for context in self.followers
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.occurrences) + 1)
        )
        if ngram[:-1] not in self.followers:
            return lower_order_prob
        discounted, backoff_mass, total = self.discounted[ngram[:-1]]
        return (discounted.get(ngram[-1], 0) + backoff_mass * lower_order_prob) / total

    def discount(self, context: tuple) -> tuple[dict, float, int]:
        counts = self.followers[context]
        cutoff = self.min_count if context else 1
        discounted = {
            word: n - self.discounts[len(context) + 1][min(n, 3) - 1]
            for word, n in counts.items()
            if n >= cutoff
        }
        return (
            discounted,
            sum(counts.values()) - sum(discounted.values()),
            sum(counts.values()),
        )

    def scores(self, text: str | None) -> tuple:
        counts = [self.occurrences[ngram[-1]] for ngram in self.grams(text)]
        unigram_score = sum(
            math.log10(
                (count + 1) / (self.occurrences.total() + len(self.occurrences) + 1)
            )
            for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), unigram_score, score


def markov_text(rng: random.Random, n_words: int) -> str:
    states = [0]
    for _ in range(n_words):
        states.append(
            (states[-1] * 7 + 1) % 40
            if rng.random() < 0.5
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"{rng.choice('wW')}{state}" for state in states[1:])


@pytest.mark.parametrize(("order", "min_count"), [(3, 1), (3, 2), (4, 1)])
def test_scores_match_reference_model_and_beat_unigram_baseline(
    spark, order, min_count
):
    rng = random.Random(16)
    train_rows = [
        *((i, markov_text(rng, rng.randint(0, 60))) for i in range(200)),
        *EDGE_CASE_ROWS,
        (9100, "w1 " * 50_000),
    ]
    eval_rows = [
        *((i, markov_text(rng, 80)) for i in range(20)),
        *EDGE_CASE_ROWS,
        *train_rows[:40],
    ]
    model = fit_kneser_ney(make_documents(spark, train_rows), order, min_count)
    reference = ReferenceModel([text for _, text in train_rows], order, min_count)
    actual = score_texts(make_documents(spark, eval_rows), model).collect()

    assert model.n_tokens == reference.occurrences.total()
    assert reference.discounts[order] != FALLBACK_DISCOUNTS
    assert sum(
        reference.probability(("w1", "w8", word))
        for word in [*reference.occurrences, "new"]
    ) == pytest.approx(1)
    for row, (doc_id, text) in zip(actual, eval_rows, strict=True):
        assert row.doc_id == doc_id and row[1:5] == pytest.approx(
            reference.scores(text)
        )
    assert sum(row.score for row in actual[:20]) > sum(
        row.base_score for row in actual[:20]
    )


def test_large_model_limits_mapped_shards_without_changing_scores(spark, monkeypatch):
    class MemoryLimitedArrayFolder(language_model.ArrayFolder):
        def mapped(self, name):
            if len(self._mapped) > 16:
                raise MemoryError("too many shards are mapped at once")
            return super().mapped(name)

    rng = random.Random(18)
    rows = [
        *((i, markov_text(rng, rng.randint(0, 60))) for i in range(200)),
        *EDGE_CASE_ROWS,
    ]
    model = fit_kneser_ney(make_documents(spark, rows[40:]))
    expected = score_texts(make_documents(spark, rows), model).collect()

    monkeypatch.setattr(language_model, "MAX_MAPPED_BYTES", 0)
    monkeypatch.setattr(language_model, "ArrayFolder", MemoryLimitedArrayFolder)
    assert Counter(
        score_texts(make_documents(spark, rows), model).collect()
    ) == Counter(expected)
    assert not uses_python_udf(score_texts(make_documents(spark, []), model))


@pytest.mark.parametrize("n_keys", [0, 1, 7, 8, 255, 256, 100_000])
def test_packed_set_contains_exactly_its_keys(n_keys):
    keys = np.arange(2 * n_keys + 10, dtype=np.uint64)
    slot_starts, remainders = pack_keys(keys[:n_keys])
    assert (
        packed_contains(slot_starts, remainders, keys).tolist()
        == (keys < n_keys).tolist()
    )
    assert slot_starts.nbytes + remainders.nbytes <= 5 * n_keys + 4


@pytest.mark.parametrize("n_keys", [0, 1, 2, 1023, 1024])
def test_deduplicated_lookup_keys_reconstruct_input(n_keys):
    high_bits, low_bits = np.random.default_rng(17).integers(
        0, 8, (2, n_keys), np.uint64
    )
    high_bit_keys = high_bits << np.uint64(61)
    for keys in (high_bit_keys, high_bit_keys | low_bits):
        indices, inverse = deduplicate_lookup_keys(keys)
        assert keys[indices][inverse].tolist() == keys.tolist()
        assert high_bits[indices].tolist() == sorted(high_bits[indices])
    assert len(deduplicate_lookup_keys(high_bit_keys)[0]) == len(set(high_bits))


def test_empty_tables(spark, tmp_path):
    empty_df = make_documents(spark, [])
    folder = str(tmp_path / "a model")
    model = fit_kneser_ney(empty_df, folder=folder)
    assert score_texts(empty_df, model).collect() == []
    assert tuple(
        score_texts(make_documents(spark, [(1, "two words")]), model).first()
    ) == (1, 3, 0, 0.0, 0.0, 1.0)
    with pytest.raises(FileExistsError):
        fit_kneser_ney(empty_df, folder=folder)
