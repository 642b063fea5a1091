"""Allow or block URLs using explicit rules, falling back to logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.llm.batches import limit_batch_bytes, mix64
from chaintally.llm.expressions import ascii_lower

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_BYTES_PER_BATCH = 2**19


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def block_probabilities(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> np.ndarray:
        rows, buckets, values = _extract_features(hosts, paths, len(self.weights))
        return _sigmoid(
            np.bincount(rows, self.weights[buckets] * values, len(hosts))
            + self.intercept
        )


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add `host` (after the first `://`, ASCII-lowercased) and `path` (up to `?` or `#`), each empty if missing."""
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return urls.withColumns({"host": ascii_lower(host), "path": path})


def fit_url_model(
    labelled: DataFrame,
    max_labelled: int = 20_000,
    n_buckets: int = 2**18,
    l2: float = 1e-4,
    n_steps: int = 300,
) -> UrlModel:
    """Fit the model on up to `max_labelled` distinct rows of `labelled(url, blocked)`, sampled by hash.

    Class weights are balanced, so both classes contribute equally to the loss. Rows containing nulls are dropped.
    With no training rows, the model gives every URL a probability of 0.5, which is allowed by default.
    """
    examples = with_host_and_path(
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_labelled)
        .collect()
    )
    weights = np.zeros(n_buckets, np.float32)
    if not sample:
        return UrlModel(weights, 0.0)
    rows, buckets, values = _extract_features(
        [row.host for row in sample], [row.path for row in sample], n_buckets
    )
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    labels = np.array([row.blocked for row in sample], int)
    sample_weights = 0.5 / np.bincount(labels)[labels]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = np.bincount(rows, params[columns] * values, len(labels)) + params[-1]
        errors = sample_weights * (_sigmoid(logits) - labels)
        return np.append(
            np.bincount(columns, errors[rows] * values, len(active_buckets))
            + l2 * params[:-1],
            errors.sum(),
        )

    # Nesterov accelerated gradient descent. Host and path features are scaled to unit norm, so the step size can be 1.
    params = prev_params = np.zeros(len(active_buckets) + 1)
    for step in range(n_steps):
        lookahead = params + step / (step + 3) * (params - prev_params)
        params, prev_params = lookahead - compute_gradient(lookahead), params
    weights[active_buckets] = params[:-1]
    return UrlModel(weights, float(params[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, the matching `rule` (or null) and `verdict` to `pages(url, ...)`.

    The longest matching rule takes precedence, with ties going to the first one listed. If no rule matches, a URL
    is blocked when its probability exceeds `threshold`. Rows are classified independently, without a shuffle. A
    null URL, or one without `://`, has an empty host and path. Duplicate rows are preserved, and the added columns
    overwrite existing columns of the same name.
    """

    @F.arrow_udf("double")
    def block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        batches = limit_batch_bytes(
            [pa.record_batch({"host": hosts, "path": paths})],
            "path",
            _URL_BYTES_PER_BATCH,
        )
        scores = [
            model.block_probabilities(
                batch["host"].to_pylist(), batch["path"].to_pylist()
            )
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(_matches_rule(rule), rule.name) for rule in sorted_rules]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    scored = with_host_and_path(pages).withColumn(
        "block_probability", block_probability("host", "path")
    )
    null_rule = F.lit(None).cast("string")
    return scored.withColumns(
        {
            "rule": F.coalesce(*rule_names, null_rule),
            "verdict": F.coalesce(*rule_verdicts, model_verdict),
        }
    )


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
    return host_matches & F.col("path").startswith(rule.path)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(
    hosts: Sequence[str], paths: Sequence[str], n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the sparse feature matrix in COO form (rows, buckets, values). Hosts and paths use different hash seeds."""
    entries = []
    for field_index, texts in enumerate((hosts, paths)):
        padded_texts = [f"^{text}$" for text in texts]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        lengths = np.array([len(text) for text in padded_texts])
        char_to_row = np.repeat(np.arange(len(padded_texts)), lengths)
        scale = 1 / np.sqrt(len(NGRAM_LENGTHS) * lengths)
        hashes = np.full(len(code_points) + 1, field_index + 1, np.uint64) << np.uint64(
            32
        )
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            hashes = mix64(hashes[:-1] + code_points[length - 1 :])
            if length in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(
                    char_to_row[: len(hashes)] == char_to_row[length - 1 :]
                )
                rows = char_to_row[valid_starts]
                entries.append(
                    (
                        rows,
                        (hashes[valid_starts] % np.uint64(n_buckets)).astype(np.int64),
                        scale[rows],
                    )
                )
    return tuple(np.concatenate(parts) for parts in zip(*entries))
