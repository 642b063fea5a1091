"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity filtering.

Spark counts all n-grams and writes them to a shared folder as sorted hash arrays, which scoring tasks memory-map.
For large models, each task maps only a few shards and the n-grams are shuffled to the matching task.
Only a few summary statistics per order are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chaintally import files
from chaintally.llm import ngram_counts as counting
from chaintally.llm.batches import limit_batch_bytes, map_groups, find_run_starts
from chaintally.llm.hash_arrays import (
    ArrayFolder,
    find,
    packed_contains,
    deduplicate_lookup_keys,
)
from chaintally.llm.lookups import map_with_lookups
from chaintally.llm.storage import Workspace, materialize, partition_count
from chaintally.runtime import scratch_folder, union_all

TEXT_BYTES_PER_SHARD = 4 * 2**20
MIN_SHARDS = 128

# Memory-mapping the whole model is cheaper than a shuffle, as long as it fits in the page cache shared by the tasks.
MAX_MAPPED_BYTES = 2 * 2**30
_MODEL_BYTES_PER_TOKEN = 10

# With a large model, score one hash bucket of texts at a time to limit shuffle disk usage.
SCORING_WAVES = 8

# Each task serves lookups for 2^4 adjacent shards of one order at a time.
_SHARD_BITS_PER_LOOKUP_GROUP = 4

# Used when an order has too few counts to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted model. `tallies[n - 1]` holds the n-gram count statistics from `ngram_counts.build_shard_arrays`."""

    layout: counting.ShardLayout
    tallies: Sequence[Sequence[int]]
    min_count: int

    @property
    def order(self) -> int:
        return len(self.tallies)

    @property
    def n_tokens(self) -> int:
        return self.tallies[0][6]

    @property
    def n_types(self) -> int:
        return sum(self.tallies[0][:5])

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2, and 3 or more."""
        n = self.tallies[order - 1][:4]
        if all(n):
            scale = n[0] / (n[0] + 2 * n[1])
            estimated = [
                count - (count + 1) * scale * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimated) > 0:
                return np.array([0, *estimated])
        return np.array([0, *FALLBACK_DISCOUNTS])


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, min_count: int = 1, folder: str | None = None
) -> KneserNeyModel:
    """Fit a model on the full `text` of each row. Tokens are words, with A-Z lowercased, plus one end marker.

    All n-grams are stored by default. Raise `min_count` to prune rarer n-grams of order 2 and above. Pruned n-grams
    still contribute to the discounts, context totals and lower orders, but their probability mass backs off to the
    next lower order. Arrays are written to `folder`, which must not exist yet, or by default to a scratch folder
    that lasts until the application ends.

    Null text is treated as empty, and duplicate rows are all counted. A model fitted on no rows scores every text 0.
    """
    if order < 2 or min_count < 1:
        raise ValueError("order must be at least 2 and min_count at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(F.col("text").cast("string"))
    if folder and files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    n_bytes = texts_df.agg(F.expr("nvl(sum(octet_length(text)), 0)")).first()[0]
    n_shards = partition_count(n_bytes, TEXT_BYTES_PER_SHARD, MIN_SHARDS)
    layout = counting.ShardLayout.for_shards(
        folder or scratch_folder(spark, "ngrams"), n_shards
    )

    def write_shards(grams: DataFrame, length: int) -> DataFrame:
        write_fn = partial(
            counting.store_shards, layout, length, min_count if length > 1 else 1
        )
        return map_groups(grams, ["shard"], write_fn, counting.NGRAMS_SCHEMA)

    with Workspace(spark) as workspace:
        unigram_dfs = []
        for wave in counting.WAVES:
            grams = texts_df.mapInArrow(
                partial(counting.count_wave, layout, order, wave),
                counting.NGRAMS_SCHEMA,
            )
            for length in range(order, 1, -1):
                grams = write_shards(grams, length)
            unigram_dfs.append(workspace.store(grams).rows)
        workspace.store(write_shards(union_all(unigram_dfs), 1))
    return KneserNeyModel(layout, _sum_tallies(spark, layout, order), min_count)


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Compute log10 probabilities of the full text for each row of `docs(doc_id, text, ...)`.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` under an add-one unigram
    model of the same counts, `score` under `model`, and the per-token `perplexity`. Out-of-vocabulary tokens
    share one extra type. Null text is treated as empty and contains only the end marker. Duplicate rows are
    preserved, and other columns are ignored.

    If the model is small enough for every task to memory-map, no shuffle is needed. Otherwise the scores
    are materialized eagerly and row order is not guaranteed.
    """
    texts_df = docs.select("doc_id", F.col("text").cast("string"))
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(_SCORES_SCHEMA)])
    if model.n_tokens * _MODEL_BYTES_PER_TOKEN <= MAX_MAPPED_BYTES:
        scores_df = texts_df.mapInArrow(partial(_score_map_side, model), schema)
    else:
        wave_col = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SCORING_WAVES))
        wave_dfs = (texts_df.filter(wave_col == wave) for wave in range(SCORING_WAVES))
        scores_df = union_all(
            materialize(_score_with_shard_lookups(df, model, schema)).rows
            for df in wave_dfs
        )
    return scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _sum_tallies(
    spark: SparkSession, layout: counting.ShardLayout, order: int
) -> list[list[int]]:
    """Sum count statistics across shards. Write files for empty shards so a missing file can be treated as an error."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ArrayFolder(layout.folder)
        total = np.zeros((order, 7), np.int64)
        for batch in batches:
            for shard, length in product(batch["id"].to_pylist(), range(1, order + 1)):
                file_name = counting.shard_file_name(length, shard)
                if not folder.has(file_name):
                    empty = np.empty((length + 2, 0), np.uint64)
                    folder.write(
                        file_name, counting.build_shard_arrays(empty[0], empty, 1)
                    )
                total[length - 1] += folder.mapped(file_name)["tally"]
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells_df = (
        spark.range(2**layout.shard_bits)
        .mapInArrow(sum_partition, "cell long, value long")
        .groupBy("cell")
        .sum("value")
    )
    return (
        np.array([value for _, value in sorted(cells_df.collect())])
        .reshape(order, -1)
        .tolist()
    )


class _BatchNgrams(NamedTuple):
    """The deduplicated n-grams of one order in a batch.

    `question` is the lookup query: a row of n-gram keys and, for orders above 1, a row of context keys.
    `chosen` holds the end token index of one occurrence of each n-gram.
    `gram_of` is the inverse index, mapping each token to the n-gram that ends there.
    """

    question: np.ndarray
    chosen: np.ndarray
    gram_of: np.ndarray


def _iter_ngrams_by_order(windows: list[np.ndarray]) -> Iterator[_BatchNgrams]:
    for length in range(1, len(windows) + 1):
        contexts = [counting.context_keys(windows[-length:-1])] if length > 1 else []
        keys = counting.ngram_keys(*contexts, windows[-1]) if contexts else windows[-1]
        unique_indices, inverse_indices = deduplicate_lookup_keys(keys)
        yield _BatchNgrams(
            np.stack([row[unique_indices] for row in (keys, *contexts)]),
            unique_indices,
            inverse_indices,
        )


def _score_map_side(
    model: KneserNeyModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookup_fn = partial(_looked_up, model, ArrayFolder(model.layout.folder))
    return (
        _score_batch(model, batch, lookup_fn) for batch in limit_batch_bytes(batches)
    )


def _score_with_shard_lookups(
    texts_df: DataFrame, model: KneserNeyModel, schema: StructType
) -> DataFrame:
    def build_queries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        windows, _ = counting.token_windows(batch["text"], model.order)
        return (grams.question for grams in _iter_ngrams_by_order(windows))

    def run_lookup(length: int, question: np.ndarray) -> np.ndarray:
        return _looked_up(model, ArrayFolder(model.layout.folder), length, question)

    def compute_scores(
        batch: pa.RecordBatch, lookup_results: list[np.ndarray]
    ) -> pa.RecordBatch:
        return _score_batch(model, batch, lambda length, _: lookup_results[length - 1])

    return map_with_lookups(
        texts_df,
        build_queries,
        run_lookup,
        compute_scores,
        schema,
        max(model.layout.shard_bits - _SHARD_BITS_PER_LOOKUP_GROUP, 1),
    )


def _score_batch(
    model: KneserNeyModel,
    batch: pa.RecordBatch,
    lookup_fn: Callable[[int, np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    windows, offsets = counting.token_windows(batch["text"], model.order)
    ngrams_by_order = _iter_ngrams_by_order(windows)
    unigrams = next(ngrams_by_order)
    probabilities, occurrences = _unigram_probabilities(
        model, unigrams, lookup_fn(1, unigrams.question)
    )
    counts = occurrences
    for length, grams in enumerate(ngrams_by_order, 2):
        # A token's context is the (n-1)-gram ending at the previous token, or only start markers at the start of a text.
        has_context = np.roll(counts > 0, 1)
        has_context[offsets[:-1]] = model.n_tokens > 0
        stats = lookup_fn(length, grams.question)
        probabilities, counts = _interpolate_probabilities(
            model, length, grams, stats, probabilities, has_context
        )
    add_one_probs = (occurrences + 1) / (model.n_tokens + model.n_types + 1)
    token_metrics = {
        "n_known": (occurrences > 0).astype(np.int64),
        "base_score": np.log10(add_one_probs),
        "score": np.log10(probabilities),
    }
    doc_metrics = {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in token_metrics.items()
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), **doc_metrics}
    )


def _looked_up(
    model: KneserNeyModel, folder: ArrayFolder, length: int, question: np.ndarray
) -> np.ndarray:
    """Return a row of n-gram counts, followed by occurrences (unigrams) or `_lookup_contexts` rows (higher orders)."""
    keys = question[0]
    discounts = model.discounts(length)
    stats = np.zeros((len(question) + 1, len(keys)))
    for shard, shard_slice in model.layout.shard_slices(keys):
        arrays = folder.mapped(counting.shard_file_name(length, shard))
        if length == 1:
            hits, positions = find(arrays["keys"], keys[shard_slice])
            stats[:, shard_slice.start + hits] = (
                arrays["counts"][positions],
                arrays["occurrences"][positions],
            )
        else:
            stats[0, shard_slice] = _lookup_counts(arrays, keys[shard_slice])
            stats[1:, shard_slice] = _lookup_contexts(
                arrays, question[1, shard_slice], discounts
            )
    return stats


def _unigram_probabilities(
    model: KneserNeyModel, unigrams: _BatchNgrams, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's continuation probability, interpolated with a uniform distribution, and training count."""
    counts, occurrences = stats.astype(np.int64)
    tally = model.tallies[0]
    discounts = model.discounts(1)
    if not model.n_tokens:
        return np.ones(len(unigrams.gram_of)), occurrences[unigrams.gram_of]
    backoff_mass = discounts[[1, 2, 3, 3, 3]] @ tally[:5]
    probabilities = (
        counts - discounts[np.minimum(counts, 3)] + backoff_mass / (model.n_types + 1)
    ) / tally[5]
    return probabilities[unigrams.gram_of], occurrences[unigrams.gram_of]


def _interpolate_probabilities(
    model: KneserNeyModel,
    length: int,
    grams: _BatchNgrams,
    stats: np.ndarray,
    lower_order_probs: np.ndarray,
    has_context: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token probabilities, interpolated with `lower_order_probs`, and counts for order `length`.

    A context with no stored entry is a singleton (followed by one token, once) if `has_context` is set.
    Otherwise it leaves the lower-order probability unchanged.
    """
    discounts, (_, unique_indices, inverse_indices) = model.discounts(length), grams
    counts, (backoff_mass, totals) = stats[0].astype(np.int64), stats[1:]
    default_backoff = np.where(
        has_context[unique_indices] & (model.min_count == 1), discounts[1], 1.0
    )
    backoff_mass = np.where(totals > 0, backoff_mass, default_backoff)
    totals = np.maximum(totals, 1)
    discounted_probs = (counts - discounts.take(counts, mode="clip")) / totals
    return (
        discounted_probs[inverse_indices]
        + (backoff_mass / totals)[inverse_indices] * lower_order_probs,
        counts[inverse_indices],
    )


def _lookup_contexts(
    arrays: dict[str, np.ndarray], contexts: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    """Return two rows: each context's unnormalized backoff mass and total count. Both are 0 if it has no entry."""
    run_starts = find_run_starts(contexts)
    hits, positions = find(arrays["contexts"], contexts[run_starts])
    stats = np.zeros((2, len(run_starts)))
    stats[0, hits] = arrays["pruned"][positions] + sum(
        discounts[count] * arrays[f"n_{count}"][positions] for count in (1, 2, 3)
    )
    stats[1, hits] = arrays["total"][positions]
    return np.repeat(stats, np.diff(run_starts, append=len(contexts)), axis=1)


def _lookup_counts(arrays: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    is_singleton = packed_contains(
        arrays["single_starts"], arrays["single_remainders"], keys
    )
    counts = is_singleton.astype(np.int64)
    remaining_indices = np.flatnonzero(~is_singleton)
    hits, positions = find(arrays["keys"], keys[remaining_indices])
    counts[remaining_indices[hits]] = arrays["counts"][positions]
    return counts
