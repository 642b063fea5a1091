"""Holder concentration matches the reference results while ranking far fewer rows than one per holder per day."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest

from chaintally.operators import holders
from chaintally.settings import ZERO_ADDRESS
from tests.compare import as_tuples, assert_same_tuples
from tests.test_scaling import NO_BROADCAST

FIRST_DAY = date(2024, 1, 1)


def cents_to_decimal(cents):
    return None if cents is None else Decimal(f"{cents}e-2")


def make_positions(spark, rows):
    schema = "address string, day date, net_position decimal(38, 2)"
    return spark.createDataFrame(
        [(holder, day, cents_to_decimal(cents)) for holder, day, cents in rows], schema
    )


def reference_concentration(rows):
    latest_positions = {}
    for current_day in sorted({day for _, day, _ in rows}):
        latest_positions |= {
            holder: cents for holder, day, cents in rows if day == current_day
        }
        balances = sorted(
            (cents for cents in latest_positions.values() if cents > 0), reverse=True
        )
        n, total = len(balances), sum(balances)
        n_majority = 1 + sum(
            2 * running_total <= total for running_total in accumulate(balances)
        )
        gini_numerator = sum(
            cents * (n - 1 - 2 * rank) for rank, cents in enumerate(balances)
        )
        yield current_day, n, cents_to_decimal(total), sum(
            balances[:10]
        ) / total, n_majority, gini_numerator / (n * total)


@pytest.mark.parametrize(
    "holdings", [range(-2, 6), range(-1000, 100_000), range(10**30, 10**30 + 50)]
)
def test_concentration_matches_full_daily_ranking(spark, conf, holdings):
    conf(NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    rows = [
        (f"holder {number}", FIRST_DAY + timedelta(2 * day), rng.choice(holdings))
        for day in range(40)
        for number in rng.sample(range(150), rng.randint(5, 20))
    ]
    rows += [
        ("whale", FIRST_DAY + timedelta(31), 9 * 10**37),
        ("whale", FIRST_DAY + timedelta(35), 0),
    ]
    assert_same_tuples(
        as_tuples(holders.compute_concentration(make_positions(spark, rows))),
        list(reference_concentration(rows)),
    )


def test_nulls_and_zero_address_are_not_counted_as_holders(spark):
    day1, day2, day3 = (FIRST_DAY + timedelta(day) for day in range(3))
    rows = [("a", day1, 500), ("a", day2, None), ("a", day3, 500)]
    rows += [(None, day1, 7), ("b", None, 9), (ZERO_ADDRESS, day1, 3)]
    no_holders = (0, 0, None, None, None)
    single_holder = (1, 5, 1.0, 1, 0.0)
    actual = {
        day: tuple(metrics)
        for day, *metrics in holders.compute_concentration(
            make_positions(spark, rows)
        ).collect()
    }
    assert actual == {
        None: no_holders,
        day1: single_holder,
        day2: no_holders,
        day3: single_holder,
    }
    assert holders.compute_concentration(make_positions(spark, [])).collect() == []


def test_inactive_holders_are_not_materialized_per_day(spark, written):
    rows = [
        (f"holder {number}", FIRST_DAY + timedelta(number // 5), number + 1)
        for number in range(2000)
    ]
    assert_same_tuples(
        as_tuples(holders.compute_concentration(make_positions(spark, rows))),
        list(reference_concentration(rows)),
    )
    assert max(df.count() for df in written) <= 2 * len(rows)
