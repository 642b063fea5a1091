"""Test investigations and metrics at and just beyond each threshold, using hand-computed expected results."""

from decimal import Decimal

from chaintally.operators import activity, gas, patterns, screening
from tests.compare import as_tuples, assert_same_tuples

SECONDS_PER_DAY = 86_400
HUGE = "9" * 32


def flows(spark, *payments):
    """Build token flows from (sender, receiver, time[, amount]) tuples, using each index as the transaction hash."""
    rows = [
        (
            "usdt",
            sender,
            receiver,
            time,
            str(index),
            float(*amount or [1]),
            Decimal(*amount or [1]),
        )
        for index, (sender, receiver, time, *amount) in enumerate(payments)
    ]
    schema = """asset string, from_address string, to_address string, time bigint, transaction_hash string,
                amount double, token_amount decimal(38, 2)"""
    return spark.createDataFrame(rows, schema)


def mixer(spark):
    return spark.createDataFrame([(" M ",), ("m",), (None,)], "address string")


def test_pass_through_boundaries(spark):
    flows_df = flows(
        spark,
        ("a", "x", 0, 100),
        ("b", "x", 0, 50),
        ("x", "same block", 0, 100),
        ("x", "lowest share", 1, 95),
        ("x", "too little", 2, "94.99"),
        ("x", "too much", 3, "100.01"),
        ("x", "last second", 600, 100),
        ("x", "too late", 601, 100),
        ("c", "y", 0, f"{HUGE}.98"),
        ("y", "all of it", 1, f"{HUGE}.98"),
        ("y", "a cent more", 1, f"{HUGE}.99"),
    )
    result_df = patterns.detect_pass_throughs(flows_df).select(
        "source_address", "target_address", "in_amount", "held_seconds"
    )
    assert sorted(as_tuples(result_df)) == [
        ("a", "last second", 100, 600),
        ("a", "lowest share", 100, 1),
        ("c", "all of it", Decimal(f"{HUGE}.98"), 1),
    ]


def test_round_trip_boundaries(spark):
    at_limit = [("a", "b", 3599), ("b", "a", 7199)]
    over_limit = [("c", "d", 3599), ("d", "c", 7200)]
    same_block = [("e", "f", 5), ("f", "e", 5)]
    cycle = [
        ("g", "h", 10),
        ("g", "h", 19),
        ("h", "i", 20),
        ("i", "g", 30),
        ("g", "h", 40),
    ]
    assert sorted(
        as_tuples(
            patterns.detect_round_trips(
                flows(spark, *at_limit, *over_limit, *same_block, *cycle)
            )
        )
    ) == [
        ("a", "b", "b", 2, 3599, 3600),
        ("g", "h", "i", 3, 10, 11),
        ("h", "i", "g", 3, 20, 20),
    ]


def test_payouts_match_deposits_from_one_second_to_one_day_earlier(spark):
    deposits = [
        ("a", "m", 100),
        ("a", "m", SECONDS_PER_DAY + 100),
        ("b", "m", SECONDS_PER_DAY + 200),
        ("c", "m", 100, 2),
    ]
    expected = {
        100: (0, 0, None),
        101: (1, 1, "a"),
        SECONDS_PER_DAY + 100: (1, 1, "a"),
        SECONDS_PER_DAY + 101: (1, 1, "a"),
        SECONDS_PER_DAY + 201: (2, 2, None),
        2 * SECONDS_PER_DAY + 101: (1, 1, "b"),
        2 * SECONDS_PER_DAY + 201: (0, 0, None),
    }
    payouts_df = screening.find_payout_candidates(
        flows(spark, *deposits, *(("m", "z", time) for time in expected)), mixer(spark)
    )
    assert {row.payout_time: row[-3:] for row in payouts_df.collect()} == expected


def test_mixer_pools_distinguish_amounts_beyond_double_precision(spark):
    flows_df = flows(
        spark,
        ("a", "m", 1, f"{HUGE}.01"),
        ("b", "m", 1, f"{HUGE}.02"),
        ("m", "z", 2, f"{HUGE}.02"),
    )
    assert (
        screening.find_payout_candidates(flows_df, mixer(spark)).first().sole_depositor
        == "b"
    )


def test_taint_is_diluted_only_by_prior_inflows_and_stops_at_hop_limit(spark):
    flows_df = flows(
        spark,
        ("m", "a", 1, 10),
        ("x", "a", 2, 30),
        ("y", "a", 3, 60),
        ("a", "too soon", 1, 8),
        ("a", "b", 3, 8),
        ("b", "c", 4, 4),
        ("c", "too far", 5, 4),
    )
    shares_df = screening.compute_taint_shares(
        flows_df, mixer(spark), intermediaries=2
    ).drop("asset")
    assert_same_tuples(
        as_tuples(shares_df),
        [("a", 100.0, 10.0, 0.1), ("b", 8.0, 2.0, 0.25), ("c", 4.0, 1.0, 0.25)],
    )


def test_taint_iterations_use_numeric_ids_per_asset(spark, written):
    rows = [
        ("eth", "m", "a", 1, 2.0),
        ("eth", "a", "b", 2, 1.0),
        ("usdt", "a", "b", 2, 1.0),
    ]
    flows_df = spark.createDataFrame(
        rows, ["asset", "from_address", "to_address", "time", "amount"]
    )
    shares_df = screening.compute_taint_shares(flows_df, mixer(spark), intermediaries=1)
    assert sorted(as_tuples(shares_df)) == [
        ("eth", "a", 2.0, 2.0, 1.0),
        ("eth", "b", 1.0, 1.0, 1.0),
    ]
    assert "string" not in dict(written[-1].dtypes).values()


def test_gap_of_exactly_one_minute_continues_burst(spark):
    rows = [
        ("a", time, receiver, 1.0)
        for time, receiver in [(0, "x"), (60, "x"), (121, "y"), (182, None), (182, "z")]
    ]
    schema = "from_address string, timestamp bigint, to_address string, gas_fee double"
    bursts_df = activity.detect_bursts(spark.createDataFrame(rows, schema))
    assert sorted(as_tuples(bursts_df)) == [
        ("a", 0, 60, 2, 1, 2.0),
        ("a", 182, 182, 2, 1, 2.0),
    ]


def test_receivers_with_equal_gas_share_a_rank(spark):
    rows = [
        ("a", 10**12, 1.0, False),
        ("b", 7, 1.0, True),
        (None, 7, 1.0, False),
        ("c", 0, 0.0, False),
    ]
    schema = "to_address string, gas_used bigint, gas_fee double, failed boolean"
    ranks_df = gas.compute_receiver_costs(spark.createDataFrame(rows, schema)).select(
        "to_address", "gas_rank"
    )
    assert dict(ranks_df.collect()) == {"a": 1, "b": 2, None: 2, "c": 4}
