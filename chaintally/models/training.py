"""Shared model utilities: time-based splits, deterministic training input, evaluation and persistence."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.ordered import with_prefix_aggregates, prefix_sum
from chaintally.runtime import materialize_with_count, scratch_folder
from chaintally.sources.store import Store

SEED = 17
MIN_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 250_000


def with_time_split(df: DataFrame, train_percent: int = 80) -> DataFrame:
    """Add `split`: `train` for the lowest `train_percent` of the distinct block numbers, else `test`."""
    blocks, n_blocks = materialize_with_count(df.select("block_number").distinct())
    ranked = with_prefix_aggregates(blocks, [], "block_number", n_lower=prefix_sum("1"))
    boundary = ranked.filter(
        f"coalesce(n_lower, 0) = {n_blocks * train_percent // 100}"
    ).first()
    first_test_block = boundary.block_number if boundary else 0
    return df.withColumn(
        "split", F.expr(f"if(block_number < {first_test_block}, 'train', 'test')")
    )


def repartition_deterministically(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition and sort by the unique `key`, since Spark ML's sampling depends on partitioning and row order."""
    return df.repartition(
        MIN_TRAINING_TASKS + n_rows // ROWS_PER_TRAINING_TASK, key
    ).sortWithinPartitions(key)


def with_feature_vector(df: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Assemble `feature_cols` into the `features` vector column that Spark ML expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_forest(
    estimator: RandomForestClassifier, train_df: DataFrame
) -> RandomForestClassificationModel:
    """Fit a forest. Binary models are saved and reloaded to drop the summary, whose session is not serialisable."""
    model = estimator.fit(train_df)
    if model.numClasses > 2:
        return model
    folder = scratch_folder(train_df.sparkSession, "forest")
    model.save(folder)
    return RandomForestClassificationModel.load(folder)


def evaluate_mae(
    scored: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a naive baseline on the test split."""
    return scored.filter("split = 'test'").selectExpr(
        "count(*) as n_test_rows",
        f"avg(abs({predicted_col} - {actual_col})) as model_error",
        f"avg(abs({baseline_col} - {actual_col})) as baseline_error",
    )


def save_model(
    store: Store, name: str, model: MLWritable | None
) -> dict[str, str | None]:
    """Save a Spark ML model to a new folder. It becomes current when the returned progress entry is committed."""
    if model is None:
        return {name: None}
    folder = store.new_folder(name)
    model.save(f"{store.root}/{folder}")
    return {name: folder}


def load_model(store: Store, name: str, model_class: type):
    """Load the current model saved under `name`, or return None if training produced no model."""
    folder = store.progress[name]
    return model_class.load(f"{store.root}/{folder}") if folder else None
