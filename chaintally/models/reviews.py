"""Classify token transactions as usual or unusual, using analyst verdicts as labels."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.hextext import normalize_hash
from chaintally.models.training import (
    SEED,
    fit_forest,
    repartition_deterministically,
    with_feature_vector,
)
from chaintally.models.unusual import TRAITS

# Aggregates over the transfers of a transaction.
FEATURES = {
    "n_transfers": "count(*)",
    **{f"{agg}_{name}": f"{agg}({name})" for name in TRAITS for agg in ("min", "max")},
}


def build_review_dataset(binned: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate `unusual.with_binned_features` into `FEATURES` per hash, adding any unanimous `verdict` and a `split`.

    Verdicts other than `usual` and `unusual` are ignored. A quarter of the labelled hashes are held out as `test`.
    """
    verdicts = (
        reviews.filter("verdict in ('usual', 'unusual')")
        .groupBy(normalize_hash("tx_hash").alias("transaction_hash"))
        .agg(F.expr("if(min(verdict) = max(verdict), min(verdict), null) as verdict"))
    )
    features = binned.groupBy("transaction_hash").agg(
        *(F.expr(sql).alias(name) for name, sql in FEATURES.items())
    )
    split_sql = "case when verdict is null then 'open' when right(transaction_hash, 1) <= '3' then 'test' else 'train' end"
    return features.join(verdicts, "transaction_hash", "left").withColumn(
        "split", F.expr(split_sql)
    )


def fit(transactions: DataFrame) -> RandomForestClassificationModel | None:
    """Train a random forest on the `train` rows. Return None unless both classes are present."""
    train_df = transactions.filter("split = 'train'")
    n_rows, n_classes = train_df.agg(F.count("*"), F.count_distinct("verdict")).first()
    if n_classes < 2:
        return None
    examples = with_feature_vector(
        repartition_deterministically(train_df, n_rows, "transaction_hash"), FEATURES
    )
    estimator = RandomForestClassifier(
        numTrees=30, maxDepth=7, featureSubsetStrategy="0.5", seed=SEED
    )
    return fit_forest(
        estimator,
        examples.selectExpr("features", "double(verdict = 'unusual') as label"),
    )


def score(
    model: RandomForestClassificationModel | None, transactions: DataFrame
) -> DataFrame:
    """Return each hash with its split, verdict and predicted probability `chance_unusual` (null without a model)."""
    probability = F.lit(None).cast("double")
    if model:
        transactions = model.transform(with_feature_vector(transactions, FEATURES))
        probability = vector_to_array("probability")[1]
    return transactions.select(
        "transaction_hash", "split", "verdict", probability.alias("chance_unusual")
    )


def evaluate_precision_recall(scored: DataFrame) -> DataFrame:
    """Return one row with precision and recall on the test split, treating probabilities above 0.5 as positive."""
    true_positives = "count_if(verdict = 'unusual' and chance_unusual > 0.5)"
    return scored.filter("split = 'test'").selectExpr(
        "count(*) as n_test_rows",
        f"try_divide({true_positives}, count_if(chance_unusual > 0.5)) as precision",
        f"try_divide({true_positives}, count_if(verdict = 'unusual')) as recall",
    )
