"""Test the models on held-out data, after a save/load round trip, and with minimal training data."""

import math
import random
from statistics import mean, median

import numpy as np
import pytest

from chaintally import Store, plans
from chaintally.models import segments
from tests.chains import (
    BASE_EPOCH_SECONDS,
    GWEI,
    A,
    B,
    ChainBuilder,
    address,
    transaction,
    tx_hash,
)
from tests.compare import as_tuples, assert_same_rows, run_expected_sql


def train_and_verify_reload(job, spark, data_dir, out_dir):
    """Run the job, check that the saved model reproduces its output, and return it as a pandas DataFrame."""
    result = job(spark, str(data_dir), str(out_dir)).toArrow()
    assert_same_rows(job(spark, str(data_dir), str(out_dir), retrain=False), result)
    return result.to_pandas()


def test_gas_model_outperforms_global_median_baseline(spark, samples, tmp_path):
    df = train_and_verify_reload(
        plans.gas_used_model, spark, samples / "sf0.01", tmp_path
    )
    train = df[df.split == "train"]
    test = df[df.split == "test"]
    assert train.block_number.nunique() == df.block_number.nunique() * 4 // 5
    assert train.block_number.max() < test.block_number.min()

    model_mae = (test.predicted_gas - test.gas_used).abs().mean()
    assert model_mae < 0.5 * (test.gas_used - median(train.gas_used)).abs().mean()
    assert Store(spark, str(tmp_path)).read(
        "gas_used_errors"
    ).first().model_error == pytest.approx(model_mae)


def test_price_forecast_outperforms_previous_price_baseline(spark, samples, tmp_path):
    df = train_and_verify_reload(
        plans.gas_price_forecast, spark, samples / "sf0.1", tmp_path
    )
    df = df.sort_values("block_number")
    medians = (
        run_expected_sql("block_gas_prices", str(samples / "sf0.1"))
        .sort_by("block_number")["median_price"]
        .to_pylist()
    )
    assert (list(df.previous_price), list(df.median_price)) == (
        medians[:-1],
        medians[1:],
    )

    test = df[df.split == "test"]
    baseline_mae = (test.previous_price - test.median_price).abs().mean()
    assert (test.predicted_price - test.median_price).abs().mean() < 0.8 * baseline_mae
    assert Store(spark, str(tmp_path)).read(
        "gas_price_errors"
    ).first().baseline_error == pytest.approx(baseline_mae)


@pytest.mark.parametrize("job", [plans.gas_used_model, plans.gas_price_forecast])
def test_last_block_target_does_not_leak_into_predictions(spark, tmp_path, job):
    def predict(last_gas, last_price):
        chain = ChainBuilder()
        for number in range(10):
            gas, price = (
                (last_gas, last_price)
                if number == 9
                else (30_000 + 100 * number, (5 + number % 3) * GWEI)
            )
            duplicate_hash_txs = [transaction(9, A, address(50))] if number == 0 else []
            chain.block(
                number,
                BASE_EPOCH_SECONDS + 12 * number,
                [transaction(number, A, B, 0, price), *duplicate_hash_txs],
            )
            chain.receipt(number, gas)
        df = job(spark, chain.write(tmp_path))
        return df.select("block_number", df.columns[-1]).toArrow()

    assert_same_rows(predict(1, GWEI), predict(10**9, 900 * GWEI))


def test_classifier_meets_macro_recall_threshold(spark, samples, tmp_path):
    df = train_and_verify_reload(
        plans.address_kind_classifier, spark, samples / "sf0.1", tmp_path
    )
    test = df[df.split == "test"]
    recalls = (test.predicted_kind == test.label).groupby(test.label).mean()
    assert recalls.mean() > 0.6 and df.predicted_kind.notna().all()
    stored_recalls = (
        Store(spark, str(tmp_path)).read("kind_test_results").select("label", "recall")
    )
    assert dict(stored_recalls.collect()) == pytest.approx(recalls.to_dict())


def test_segments_are_compact_and_report_distance_to_centroid(spark, samples, tmp_path):
    df = train_and_verify_reload(
        plans.address_segments, spark, samples / "sf0.01", tmp_path
    )
    df = df.merge(
        run_expected_sql("address_profiles", str(samples / "sf0.01")).to_pandas(),
        how="outer",
        validate="1:1",
    )
    features = np.log1p(df[list(segments.FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    offsets = features - features.groupby(df.segment).transform("mean")
    assert np.allclose(df.distance, np.linalg.norm(offsets, axis=1), atol=1e-7)
    assert (df.distance**2).sum() < 0.4 * (features**2).to_numpy().sum()
    sizes = (
        Store(spark, str(tmp_path)).read("segments").select("segment", "n_addresses")
    )
    assert dict(sizes.collect()) == df.segment.value_counts().to_dict()
    assert set(df.segment) == set(range(8))


def test_injected_outliers_get_the_highest_scores(spark, tmp_path):
    chain, rng = ChainBuilder(), random.Random(6)
    for number in range(300):
        chain.block(
            number, BASE_EPOCH_SECONDS - 7200 + 12 * number, [transaction(number, A, B)]
        )
        chain.receipt(number, 4 * 10**9 if number == 200 else 50_000)
        units = 10**15 if number == 100 else rng.randrange(8 * 10**7, 12 * 10**7)
        chain.transfer(
            number, number, address(number % 5), address(10 + number % 3), units
        )
    df = train_and_verify_reload(
        plans.unusual_transfer_scores, spark, chain.write(tmp_path), tmp_path / "out"
    )
    flagged = df[df.is_unusual].sort_values("score", ascending=False)
    assert list(flagged.transaction_hash) == [tx_hash(100)[2:], tx_hash(200)[2:]]
    assert [reason.split("_")[0] for reason in flagged.main_reason] == ["amount", "fee"]
    assert len(df) == 300 and mean(df.score) < 0.1


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (plans.gas_used_model, [(1, tx_hash(1)[2:], "test", 21_000, None)]),
        (plans.gas_price_forecast, []),
        (plans.address_kind_classifier, [(A, "unlabelled", None, None)]),
        (plans.address_segments, [(A, 0, 0.0)]),
        (plans.unusual_transfer_scores, []),
        (plans.transaction_review_queue, []),
    ],
)
def test_models_handle_single_transaction_input(spark, tmp_path, job, wanted):
    chain = ChainBuilder()
    chain.block(1, BASE_EPOCH_SECONDS, [transaction(1, A, None)])
    chain.receipt(1)
    assert as_tuples(job(spark, chain.write(tmp_path))) == wanted


@pytest.mark.parametrize("n_blocks", [2, 3, 4])
def test_forecast_handles_few_blocks_with_identical_timestamps(
    spark, tmp_path, n_blocks
):
    chain = ChainBuilder()
    for number in range(n_blocks):
        chain.block(
            number,
            BASE_EPOCH_SECONDS,
            [transaction(number, A, B, 0, (number + 1) * GWEI)],
        )
        chain.receipt(number)
    prices = [
        row.predicted_price
        for row in plans.gas_price_forecast(spark, chain.write(tmp_path)).collect()
    ]
    assert len(prices) == n_blocks - 1 and all(0 < price < 1e-8 for price in prices)


def test_gas_model_predicts_when_all_train_hashes_are_in_test_split(spark, tmp_path):
    chain = ChainBuilder()
    for number in (1, 2):
        chain.block(number, BASE_EPOCH_SECONDS + number, [transaction(1, A, B)])
    chain.receipt(1, 99_000)
    df = train_and_verify_reload(
        plans.gas_used_model, spark, chain.write(tmp_path), tmp_path / "out"
    )
    assert list(df.predicted_gas) == [21_000, 21_000]


def test_review_queue_ranks_held_out_unusual_transactions_higher(
    spark, samples, tmp_path
):
    df = train_and_verify_reload(
        plans.transaction_review_queue, spark, samples / "sf0.1", tmp_path
    )
    test = df[df.split == "test"]
    unusual_scores, usual_scores = (
        test[test.verdict == verdict].chance_unusual.to_numpy()
        for verdict in ("unusual", "usual")
    )
    assert df.transaction_hash.is_unique and df[df.split == "open"].verdict.isna().all()
    assert np.mean(unusual_scores[:, None] > usual_scores) > 0.75
