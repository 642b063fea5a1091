"""Cluster addresses into segments of similar behaviour with k-means."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.models.training import (
    SEED,
    repartition_deterministically,
    load_model,
    save_model,
    with_feature_vector,
)
from chaintally.runtime import run_together
from chaintally.sources.store import Store

FEATURES = (
    "n_sent",
    "n_received",
    "eth_sent",
    "eth_received",
    "n_token_sent",
    "n_token_received",
)

# k-means finds only a local optimum, so run it with this many seeds and keep the lowest-cost model.
N_RESTARTS = 3

Scaling = dict[str, list[float]]


def _standardize_features(profiles: DataFrame, scaling: Scaling) -> DataFrame:
    """Return each address with its log1p-transformed, standardised `FEATURES`, as columns and as a vector."""
    columns = (
        f"(log1p({name}) - {mean!r}d) * {factor!r}d as {name}"
        for name, (mean, factor) in scaling.items()
    )
    return with_feature_vector(profiles.selectExpr("address", *columns), FEATURES)


@dataclass(frozen=True)
class Segmenter:
    """Per-feature mean and inverse standard deviation, plus a k-means model (None if all features are constant)."""

    scaling: Scaling
    centres: KMeansModel | None

    @classmethod
    def fit(cls, profiles: DataFrame, n_segments: int = 8) -> Segmenter:
        """Train on address profiles, scaling features to zero mean and unit variance. Constant features become 0."""
        scaling_exprs = (
            f"""array(coalesce(avg(log1p({name})), 0),
                      if(min({name}) < max({name}), coalesce(try_divide(1, stddev_pop(log1p({name}))), 0), 0))"""
            for name in FEATURES
        )
        n_addresses, *scaling_params = profiles.selectExpr(
            "count(*)", *scaling_exprs
        ).first()
        scaling = dict(zip(FEATURES, scaling_params))
        if not any(factor for _, factor in scaling_params):
            return cls(scaling, None)
        scaled = _standardize_features(
            repartition_deterministically(profiles, n_addresses, "address"), scaling
        )
        estimators = (
            KMeans(k=n_segments, predictionCol="segment", tol=0.01, seed=SEED + n)
            for n in range(N_RESTARTS)
        )
        models = run_together(
            profiles.sparkSession,
            [partial(estimator.fit, scaled) for estimator in estimators],
        )
        # Compare costs to six significant digits so floating-point noise cannot break ties between equally good models.
        return cls(
            scaling,
            min(
                models, key=lambda model: float(f"{model.summary.trainingCost + 1:.5e}")
            ),
        )

    @classmethod
    def load(cls, store: Store) -> Segmenter:
        return cls(
            store.progress["segment_scaling"],
            load_model(store, "segment_centres", KMeansModel),
        )

    def save(self, store: Store) -> dict:
        """Save the k-means model and return the progress entries that make this segmenter current once committed."""
        return {
            "segment_scaling": self.scaling,
            **save_model(store, "segment_centres", self.centres),
        }

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Return each `address` with its `segment` and standardised features."""
        scaled = _standardize_features(profiles, self.scaling)
        assignments = (
            self.centres.transform(scaled)
            if self.centres
            else scaled.withColumn("segment", F.lit(0))
        )
        return assignments.drop("features")


def summarize_segments(assignments: DataFrame) -> DataFrame:
    """Compute each segment's size and mean standardised features."""
    means = (F.avg(name).alias(f"mean_{name}") for name in FEATURES)
    return assignments.groupBy("segment").agg(F.count("*").alias("n_addresses"), *means)


def compute_centroid_distances(assignments: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute each address's Euclidean distance to its segment's centroid. `summary` has one row per segment."""
    sum_squares = " + ".join(f"power({name} - mean_{name}, 2)" for name in FEATURES)
    return assignments.join(F.broadcast(summary), "segment").selectExpr(
        "address", "segment", f"sqrt({sum_squares}) distance"
    )
