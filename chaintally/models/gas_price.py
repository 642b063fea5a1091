"""Forecast a block's median gas price from the previous block.

The fee market raises prices after a full block and lowers them after an empty one, and demand has daily
seasonality. A ridge regression on the log price change models both effects.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.clock import SECONDS_PER_DAY
from chaintally.models.training import with_feature_vector
from chaintally.operators.gas import compute_price_distribution
from chaintally.operators.ordered import prefix_max, with_prefix_aggregates

# Beyond this gap, the previous block's load no longer predicts the next price.
RECENT_SECONDS = 600


def _log_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a log price ratio, clamped to [-1, 1] to limit outliers. It yields 0 if either price is 0."""
    return _clamp_sql(f"coalesce(ln(try_divide({numerator}, {denominator})), 0)")


def _clamp_sql(expr: str) -> str:
    return f"greatest(-1, least(1, {expr}))"


def _daily_cycle_delta_sql(trig_fn: str) -> str:
    return f"{trig_fn}(2 * pi() * time / {SECONDS_PER_DAY}) - {trig_fn}(2 * pi() * previous.time / {SECONDS_PER_DAY})"


_IS_RECENT_SQL = f"double(abs(time - previous.time) <= {RECENT_SECONDS})"
FEATURES = {
    "recent": _IS_RECENT_SQL,
    "previous_load": f"{_IS_RECENT_SQL} * ln(previous.n_transactions)",
    "previous_spread": f"{_IS_RECENT_SQL} * {_log_ratio('previous.p10_price', 'previous.median_price')}",
    "daily_sine": _daily_cycle_delta_sql("sin"),
    "daily_cosine": _daily_cycle_delta_sql("cos"),
}


def build_block_history(transactions: DataFrame) -> DataFrame:
    """Return one row per block with its timestamp, transaction count and gas price percentiles."""
    return compute_price_distribution(
        transactions, by=("block_number", "timestamp")
    ).selectExpr(
        "block_number",
        "timestamp as time",
        "n_transactions",
        "p10_price",
        "median_price",
    )


def build_examples(history: DataFrame) -> DataFrame:
    """Add `previous_price`, lag features and the target `change` to each block, dropping the first block."""
    block_sql = "struct(block_number, time, n_transactions, p10_price, median_price)"
    lagged = with_prefix_aggregates(
        history, [], "block_number", previous=prefix_max(block_sql)
    ).filter("previous is not null")
    return lagged.selectExpr(
        *history.columns,
        "previous.median_price as previous_price",
        f"{_log_ratio('median_price', 'previous.median_price')} as change",
        *(f"{sql} as {name}" for name, sql in FEATURES.items()),
    )


def fit(train_df: DataFrame) -> LinearRegressionModel | None:
    """Train on the output of `build_examples`. Return None if the price never changes."""
    if train_df.filter("change != 0").isEmpty():
        return None
    return LinearRegression(labelCol="change", regParam=0.001, solver="normal").fit(
        with_feature_vector(train_df, FEATURES)
    )


def predict(model: LinearRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add `predicted_price` to the output of `build_examples`. Without a model, fall back to the previous price."""
    predictions = (
        model.transform(with_feature_vector(df, FEATURES))
        if model
        else df.withColumn("prediction", F.lit(0.0))
    )
    return predictions.selectExpr(
        *df.columns,
        f"previous_price * exp({_clamp_sql('prediction')}) as predicted_price",
    )
