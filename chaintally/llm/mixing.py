"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.expressions import quote_identifier, text_or_empty, extract_words
from chaintally.llm.storage import Workspace, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")

# Estimated row size of the per-source lookup table: a 32-byte digest of the source name and four numbers.
_RATE_BYTES = 128


def plan_copies(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    n_draws: int = 32,
) -> DataFrame:
    """Return `docs(doc_id, text, source, ...)` with the number of `copies` of each row to include in the mix.

    Sizes are in words. A total of `budget` times the corpus size is allocated to the sources by weight. Each
    target is capped at `max_rate` times the source size, and the excess is redistributed to the other sources.
    `weights` maps source names to weights (missing sources get 0), or is a list that is cycled over the sources
    in code point order, nulls last.

    A row gets floor(rate) copies, plus one if its seeded hash is below the fractional part of the rate. Each
    source tries `n_draws` seeds and uses the one whose sample size is closest to its target, which matters for
    small sources. The result does not depend on partitioning, and texts are not shuffled.

    Adds `size`, `source_size`, `target`, `rate` and `copies`, replacing columns of those names. A null text
    has size 0, null is treated as its own source, and a source without words has rate 0. Duplicate rows are
    all counted and get the same number of copies. Empty input returns no rows.
    """
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        F.size(extract_words(text_or_empty())).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("ticket"),
        _source_key().alias("source_key"),
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.store(
            sized_docs.select("row.source", "source_key", "size", "ticket")
        ).rows
        totals = doc_sizes.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
        rates = workspace.store(
            _compute_sampling_rates(
                totals.withColumn("weight", _source_weight(weights)), budget, max_rate
            )
        )
        seeds = range(seed * n_draws, (seed + 1) * n_draws)
        best_seeds = materialize(
            _select_best_seeds(
                doc_sizes.join(rates.lookup(_RATE_BYTES), "source_key"), seeds
            )
        )
    plan_df = sized_docs.join(best_seeds.lookup(_RATE_BYTES), "source_key").withColumn(
        "copies", _sample_copy_count(F.col("seed"))
    )
    passthrough_columns = [
        f"row.{quote_identifier(name)}"
        for name in docs.columns
        if name.lower() not in _PLAN_COLUMNS
    ]
    return plan_df.select(*passthrough_columns, *_PLAN_COLUMNS)


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Explode the output of `plan_copies` into one row per copy, with a zero-based `copy` index."""
    sampled_df = plan_df.filter("copies > 0")
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_key() -> Column:
    """Build a non-null, fixed-width join key, so the number of sources bounds the lookup table size."""
    return F.coalesce(F.unhex(F.sha2(F.col("source").cast("string"), 256)), F.lit(b""))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in values])[source_index % len(values)]


def _compute_sampling_rates(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Compute targets and sampling rates by closed-form water filling, given one row per source.

    Sort the sources by when they reach their cap. For each, assume all preceding sources are capped and divide
    the remaining budget by the remaining weight. The largest ratio is the actual number of words per unit of weight.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = budget * F.sum("source_size").over(global_window) - F.coalesce(
        F.sum("cap").over(preceding_rows), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(global_window) - F.coalesce(
        F.sum("weight").over(preceding_rows), F.lit(0)
    )
    return (
        sources.withColumn(
            "cap",
            F.when(
                F.col("weight") > 0, F.col("source_size") * float(max_rate)
            ).otherwise(0.0),
        )
        .withColumn("share", F.try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("share").over(global_window)),
        )
        .selectExpr(
            "source_key",
            "source_size",
            "target",
            "coalesce(try_divide(target, source_size), 0) as rate",
        )
    )


def _sample_copy_count(seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64("ticket", seed.cast("long")), 11) / float(
        2**53
    )
    return F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("long")


def _select_best_seeds(doc_sizes: DataFrame, seeds: range) -> DataFrame:
    group_columns = ["source_key", "source_size", "target", "rate"]
    trials = doc_sizes.withColumn("seed", F.explode(F.lit(list(seeds))))
    sample_sizes = trials.groupBy(*group_columns, "seed").agg(
        F.sum(F.col("size") * _sample_copy_count(F.col("seed"))).alias("taken")
    )
    return sample_sizes.groupBy(*group_columns).agg(
        F.expr("min(struct(abs(taken - target), seed)).seed as seed")
    )
