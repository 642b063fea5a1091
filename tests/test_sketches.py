"""Test sketch-based estimates against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from chaintally import Store, plans
from chaintally.sketches import active, frequent, quantiles, similar
from tests.chains import address
from tests.compare import (
    as_tuples,
    assert_same_rows,
    assert_same_tuples,
    run_expected_sql,
)


def test_active_address_estimates_and_stored_sketches_are_within_tolerance(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.1")
    exact = sorted(as_tuples(run_expected_sql("exact_active_addresses", data_dir)))
    estimates = sorted(
        as_tuples(plans.approx_active_addresses(spark, data_dir, str(tmp_path)))
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.03, abs=2) for row in exact
    ]

    sketches = Store(spark, str(tmp_path)).read("daily_address_sketches")
    fifth_day, *_, active_through_fifth_day = exact[4]
    range_estimate = active.estimate_active_between(
        sketches, exact[0][0], fifth_day
    ).first()
    assert range_estimate.active == pytest.approx(active_through_fifth_day, 0.03)


def test_day_with_only_contract_creations_counts_its_senders(spark):
    address_columns = (f"'{address(1)}' as from_address", "string(null) as to_address")
    df = spark.range(2).selectExpr(
        "id * 50000 as block_number", "id as timestamp", *address_columns
    )
    assert [
        row[1:]
        for row in as_tuples(
            active.estimate_trailing_active(active.build_daily_sketches(df))
        )
    ] == [(2, 1, 1)]


def test_fee_quantiles_are_within_rank_error_bound(spark, samples):
    data_dir = str(samples / "sf0.1")
    fees = {
        "general_transactions": sorted(
            run_expected_sql("non_token_rows", data_dir)["tx_gas_fee_eth"].to_pylist()
        ),
        "tether_transactions": sorted(
            run_expected_sql("token_rows", data_dir)["tx_gas_fee_eth"].to_pylist()
        ),
    }
    rows = plans.approx_gas_fee_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 14
    for cohort, percentile, n_rows, fee in rows:
        min_rank = bisect_left(fees[cohort], fee) + 1
        max_rank = bisect_right(fees[cohort], fee)
        tolerance = n_rows / 1000 + 1
        assert n_rows == len(fees[cohort]) and min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * percentile / 100 <= max_rank + tolerance


def test_empty_cohort_keeps_its_quantile_rows(spark):
    df = quantiles.estimate_fee_quantiles(
        spark.createDataFrame(
            [(0.5, None)], "tx_gas_fee_eth double, log_value_usdt int"
        )
    )
    assert Counter(row[2:] for row in as_tuples(df)) == {(1, 0.5): 7, (0, None): 7}


def test_finds_frequent_addresses_in_high_cardinality_input(spark):
    total = 200_000
    sender_expr = """case when id % 200 = 0 then 'at the limit' when id % 251 = 1 then 'below'
                     when id % 3 = 0 then 'hot' else string(id) end as from_address"""
    df = spark.range(total, numPartitions=70).selectExpr(
        sender_expr, "if(id % 100 = 0, 'shop', null) as to_address"
    )
    exact = dict(df.groupBy("from_address").count().filter("count > 1").collect())
    assert sorted(as_tuples(frequent.find_frequent_addresses(df))) == [
        (
            "tx_from",
            "at the limit",
            pytest.approx(exact["at the limit"], abs=total / 2000),
            total,
        ),
        ("tx_from", "hot", pytest.approx(exact["hot"], abs=total / 2000), total),
        ("tx_to", "shop", 2000, total),
    ]
    assert (
        as_tuples(
            frequent.find_frequent_addresses(df.filter("from_address = 'nobody'"))
        )
        == []
    )


def test_similar_senders_match_exact_results_on_sample(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        plans.approx_similar_senders(spark, data_dir),
        run_expected_sql("exact_similar_senders", data_dir),
    )


@pytest.fixture(scope="module")
def families(spark):
    """Return calls and expected pairs for groups of near-duplicate senders that all share two hot receivers."""
    rng, receiver_sets = random.Random(5), []
    for size in [5, 6, 8, 8, 12, 20, 60] * 3:
        shared_receivers = rng.sample(range(2, 150), size)
        for _ in range(8):
            sampled_receivers = rng.sample(
                shared_receivers, size - rng.choice([0, 0, 1, 2, 3])
            )
            receiver_sets.append(
                {
                    0,
                    1,
                    *sampled_receivers,
                    *rng.sample(range(2, 150), rng.choice([0, 0, 1, 2])),
                }
            )
    calls = [
        (address(sender), address(receiver))
        for sender, receivers in enumerate(receiver_sets)
        for receiver in receivers
    ]
    expected_pairs = [
        (
            address(a),
            address(b),
            len(set_a & set_b),
            len(set_a & set_b) / len(set_a | set_b),
        )
        for (a, set_a), (b, set_b) in combinations(enumerate(receiver_sets), 2)
        if min(len(set_a), len(set_b)) >= 8
        and 10 * len(set_a & set_b) >= 7 * len(set_a | set_b)
    ]
    calls += [*calls[:50], (address(0), None)]
    return (
        spark.createDataFrame(calls, "from_address string, to_address string"),
        expected_pairs,
    )


def test_similar_senders_are_exact_in_small_shards(families, monkeypatch):
    calls, expected_pairs = families
    monkeypatch.setattr(similar, "SHARD_SENDERS", 1)
    monkeypatch.setattr(similar, "SHARD_SETS", 3)
    assert_same_tuples(as_tuples(similar.find_similar_senders(calls)), expected_pairs)


def test_finds_all_similar_pairs_with_overlapping_and_duplicate_receiver_sets(spark):
    rng = random.Random(9)
    receiver_sets = [
        frozenset(rng.sample(range(24), rng.randint(8, 11))) for _ in range(900)
    ]
    receiver_sets += rng.sample(receiver_sets, 15) * 20
    calls = [
        (address(sender), address(receiver))
        for sender, receivers in enumerate(receiver_sets)
        for receiver in receivers
    ]
    expected_pairs = [
        (address(a), address(b))
        for (a, set_a), (b, set_b) in combinations(enumerate(receiver_sets), 2)
        if 10 * len(set_a & set_b) >= 7 * len(set_a | set_b)
    ]
    actual = similar.find_similar_senders(
        spark.createDataFrame(calls, "from_address string, to_address string")
    )
    assert sorted(as_tuples(actual.select("address_a", "address_b"))) == expected_pairs
