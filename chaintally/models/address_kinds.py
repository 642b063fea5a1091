"""Classify addresses by account kind, using behavioural features and analyst labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.models.training import (
    SEED,
    fit_forest,
    repartition_deterministically,
    load_model,
    save_model,
    with_feature_vector,
)
from chaintally.operators.joins import allow_skew_split
from chaintally.runtime import materialize
from chaintally.sources.store import Store

_OUT = "role in ('sent', 'token_sent')"
_IN = "role in ('received', 'token_received')"

# Per-address aggregates. The input has one row per address, role and peer, where `n` is the event count.
FEATURES = {
    **{
        f"{name}_{role}": sql.format(role=f"role = '{role}'")
        for role in ("sent", "received", "token_sent", "token_received")
        for name, sql in {
            "n": "sum(n) filter (where {role})",
            "peers": "count_if({role})",
            "mean_amount": "ln(1e-6 + sum(amount) filter (where {role}) / sum(n) filter (where {role}))",
        }.items()
    },
    "outgoing_share": f"sum(if({_OUT}, n, 0)) / sum(n)",
    "paying_share": "sum(n_paying) filter (where role = 'sent') / sum(n) filter (where role = 'sent')",
    "payment_balance": f"sum(if({_OUT}, n_paying, -n_paying))",
    "events_per_receiver": f"avg(n) filter (where {_OUT})",
    "eth_forwarded": "try_divide(sum(if(role = 'sent', amount, 0)), sum(amount) filter (where role not like 'token%'))",
    "token_forwarded": "try_divide(sum(if(role = 'token_sent', amount, 0)), sum(if(role like 'token%', amount, 0)))",
    "mean_gas": "sum(gas) filter (where role = 'sent') / sum(n) filter (where role = 'sent')",
    "mean_gas_price": "ln(try_divide(sum(fees) filter (where role = 'sent'), sum(gas) filter (where role = 'sent')))",
    "lifetime": "ln(1 + max(last_time) - min(first_time))",
    "sending_pace": f"""ln(1 + (max(last_time) filter (where {_OUT}) - min(first_time) filter (where {_OUT}))
                               / sum(n) filter (where {_OUT}))""",
    "receiver_popularity": f"avg(ln(peer_events)) filter (where {_OUT})",
    "payee_popularity": f"min(ln(peer_events)) filter (where {_OUT} and n_paying > 0)",
    "sender_popularity": f"avg(ln(peer_events)) filter (where {_IN})",
}

# Sentinel for a feature that does not apply; lower than any real value.
_MISSING_VALUE = -1e9


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Aggregate the output of `profiles.build_address_events` into one row of `FEATURES` per address.

    Features are cast to single precision to mask floating-point differences caused by summation order.
    """
    peer_stats = events.groupBy("address", "role", "peer").agg(
        F.count("*").alias("n"),
        F.expr("count_if(amount > 0) as n_paying"),
        F.sum("amount").alias("amount"),
        F.sum("gas_used").alias("gas"),
        F.sum("gas_fee").alias("fees"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    peer_event_counts = events.groupBy(F.col("address").alias("peer")).agg(
        F.count("*").alias("peer_events")
    )
    features = (
        F.expr(f"float(coalesce({sql}, {_MISSING_VALUE}d)) as {name}")
        for name, sql in FEATURES.items()
    )
    return (
        peer_stats.join(allow_skew_split(peer_event_counts), "peer", "left")
        .groupBy("address")
        .agg(*features)
    )


def with_labels(addresses: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the analysts' unanimous `label`, if any, and a `split` that holds out a quarter of the labelled addresses."""
    grouped_tags = tags.groupBy(F.lower("address").alias("address"))
    labels = grouped_tags.agg(
        F.expr(
            "if(min(address_kind) = max(address_kind), min(address_kind), null) as label"
        )
    )
    split_sql = "case when label is null then 'unlabelled' when right(address, 1) <= '3' then 'test' else 'train' end"
    return addresses.join(labels, "address", "left").withColumn(
        "split", F.expr(split_sql)
    )


def evaluate_per_kind(scored: DataFrame) -> DataFrame:
    """Return the row count and recall for each label on the test split."""
    return (
        scored.filter("split = 'test'")
        .groupBy("label")
        .agg(
            F.count("*").alias("n_test_rows"),
            F.expr("avg(double(predicted_kind <=> label)) as recall"),
        )
    )


@dataclass(frozen=True)
class KindClassifier:
    """Random forest classifier. `kinds` maps class indices to labels; `forest` is None with fewer than two kinds."""

    kinds: list[str]
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(cls, labelled: DataFrame, max_labelled: int) -> KindClassifier:
        """Train on up to `max_labelled` labelled rows from `build_behaviour_features`, with balanced class weights."""
        train_df = materialize(
            labelled.orderBy(F.xxhash64("address"), "address").limit(max_labelled)
        )
        class_counts = dict(sorted(train_df.groupBy("label").count().collect()))
        kinds = list(class_counts)
        if len(kinds) < 2:
            return cls(kinds, None)
        # Integer-valued weights sum exactly, so task order cannot change a tree split.
        class_weights = [
            float(round(4 * max(class_counts.values()) / count))
            for count in class_counts.values()
        ]
        class_index = (F.array_position(F.lit(kinds), F.col("label")) - 1).cast("int")
        examples = repartition_deterministically(
            train_df, sum(class_counts.values()), "address"
        )
        examples = with_feature_vector(examples, FEATURES).select(
            "features",
            class_index.alias(
                "class",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(kinds)}},
            ),
            F.get(F.lit(class_weights), class_index).alias("weight"),
        )
        estimator = RandomForestClassifier(
            labelCol="class",
            weightCol="weight",
            numTrees=30,
            maxDepth=7,
            minInstancesPerNode=3,
            seed=SEED,
        )
        return cls(kinds, fit_forest(estimator, examples))

    @classmethod
    def load(cls, store: Store) -> KindClassifier:
        return cls(
            store.progress["kinds"],
            load_model(store, "kind_forest", RandomForestClassificationModel),
        )

    def save(self, store: Store) -> dict:
        """Save the forest and return the progress entries that make this classifier current once committed."""
        return {"kinds": self.kinds, **save_model(store, "kind_forest", self.forest)}

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_kind` to the output of `build_behaviour_features`."""
        if self.forest:
            predictions = self.forest.transform(with_feature_vector(df, FEATURES))
        else:
            predictions = df.withColumn("prediction", F.lit(0))
        kind = F.get(
            F.lit(self.kinds).cast("array<string>"), F.col("prediction").cast("int")
        )
        return predictions.select(*df.columns, kind.alias("predicted_kind"))
