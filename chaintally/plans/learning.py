"""Jobs that train a model, save it with its evaluation metrics, and return its predictions.

With `retrain=False` a job skips training and scores the input with the model saved in `out_dir`.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.ledger import Ledger
from chaintally.models import (
    address_kinds,
    gas_price,
    gas_used,
    reviews,
    segments,
    unusual,
)
from chaintally.models.address_kinds import KindClassifier
from chaintally.models.segments import Segmenter
from chaintally.models.training import (
    evaluate_mae,
    load_model,
    save_model,
    with_time_split,
)
from chaintally.operators import profiles
from chaintally.runtime import materialize
from chaintally.settings import DEFAULTS, Settings
from chaintally.sources.store import PartitionWrite, Store, Table


def gas_used_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each transaction's gas usage before its receipt exists, training on the earliest 80% of blocks."""
    store = Store(spark, out_dir)
    transactions = Ledger.open(spark, data_dir, settings).transactions
    dataset = materialize(
        transactions.select(
            "block_number", "transaction_hash", "to_address", "value", "gas_used"
        )
    )
    dataset = with_time_split(dataset)
    model = gas_used.fit(dataset) if retrain else store.read("gas_used_medians")
    predictions = gas_used.predict(model, dataset)
    if retrain:
        metrics = evaluate_mae(predictions, "gas_used", "predicted_gas", "baseline_gas")
        store.commit(
            PartitionWrite(Table("gas_used_medians"), model),
            PartitionWrite(Table("gas_used_errors"), metrics),
        )
    return predictions.select(
        "block_number", "transaction_hash", "split", "gas_used", "predicted_gas"
    )


def gas_price_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each block's median gas price from the previous block, training on the earliest 80% of blocks."""
    store = Store(spark, out_dir)
    transactions = Ledger.open(spark, data_dir, settings).transactions
    dataset = materialize(
        gas_price.build_examples(
            with_time_split(materialize(gas_price.build_block_history(transactions)))
        )
    )
    if retrain:
        model = gas_price.fit(dataset.filter("split = 'train'"))
        metrics = evaluate_mae(
            gas_price.predict(model, dataset),
            "median_price",
            "predicted_price",
            "previous_price",
        )
        store.commit(
            PartitionWrite(Table("gas_price_errors"), metrics),
            **save_model(store, "gas_price_regression", model),
        )
    else:
        model = load_model(store, "gas_price_regression", LinearRegressionModel)
    predictions = gas_price.predict(model, dataset)
    return predictions.select(
        "block_number", "split", "median_price", "previous_price", "predicted_price"
    )


def address_kind_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True,
    max_labelled: int = 500_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a classifier on the labels in `address_tags`, and predict the account kind of every address.

    The random forest is fitted on at most `max_labelled` training addresses, sampled by hash.
    """
    store = Store(spark, out_dir)
    ledger = Ledger.open(spark, data_dir, settings)
    events = materialize(
        profiles.build_address_events(ledger.transactions, ledger.token_rows)
    )
    dataset = materialize(
        address_kinds.with_labels(
            address_kinds.build_behaviour_features(events),
            ledger.records.raw["address_tags"],
        )
    )
    model = (
        KindClassifier.fit(dataset.filter("split = 'train'"), max_labelled)
        if retrain
        else KindClassifier.load(store)
    )
    predictions = model.predict(dataset).select(
        "address", "split", "label", "predicted_kind"
    )
    if retrain:
        store.commit(
            PartitionWrite(
                Table("kind_test_results"), address_kinds.evaluate_per_kind(predictions)
            ),
            **model.save(store),
        )
    return predictions


def address_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True,
    n_segments: int = 8,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster all addresses by their activity, and write each segment's size and feature means to `segments`."""
    store = Store(spark, out_dir)
    ledger = Ledger.open(spark, data_dir, settings)
    features = profiles.build_profiles(
        profiles.build_address_events(ledger.transactions, ledger.token_rows)
    )
    features = materialize(features.select("address", *segments.FEATURES))
    model = Segmenter.fit(features, n_segments) if retrain else Segmenter.load(store)
    assignments = model.assign(features)
    store.commit(
        PartitionWrite(Table("segments"), segments.summarize_segments(assignments)),
        **(model.save(store) if retrain else {}),
    )
    return segments.compute_centroid_distances(assignments, store.read("segments"))


def unusual_transfer_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True,
    flagged_share: float = 0.01,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute an anomaly score for each token transfer from its amount, fee, timing and counterparties.

    `main_reason` is the most anomalous feature. `is_unusual` flags scores above the approximate
    `1 - flagged_share` quantile of the training scores; that threshold is saved with the model.
    """
    store = Store(spark, out_dir)
    token_rows = Ledger.open(spark, data_dir, settings).token_rows
    features = materialize(unusual.with_binned_features(materialize(token_rows)))
    model = (
        materialize(unusual.fit(features))
        if retrain
        else store.read("transfer_histograms")
    )
    scored = unusual.score(model, features)
    if retrain:
        threshold = scored.agg(F.percentile_approx("score", 1 - flagged_share)).first()[
            0
        ]
        store.commit(
            PartitionWrite(Table("transfer_histograms"), model),
            unusual_threshold=threshold or 0.0,
        )
    return scored.withColumn(
        "is_unusual", F.col("score") > store.progress["unusual_threshold"]
    )


def transaction_review_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train an anomaly classifier on the analyst labels in `tx_reviews`, and score all token transactions.

    The review queue consists of the rows in the `open` split, prioritized by descending `chance_unusual`.
    """
    store = Store(spark, out_dir)
    ledger = Ledger.open(spark, data_dir, settings)
    features = unusual.with_binned_features(materialize(ledger.token_rows))
    dataset = materialize(
        reviews.build_review_dataset(features, ledger.records.raw["tx_reviews"])
    )
    model = (
        reviews.fit(dataset)
        if retrain
        else load_model(store, "review_forest", RandomForestClassificationModel)
    )
    scored = reviews.score(model, dataset)
    if retrain:
        metrics_write = PartitionWrite(
            Table("review_test_results"), reviews.evaluate_precision_recall(scored)
        )
        store.commit(metrics_write, **save_model(store, "review_forest", model))
    return scored
