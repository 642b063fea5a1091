"""Test holdings, swaps and deposits against reference implementations and hand-computed results."""

import random
from collections import deque
from datetime import date
from decimal import Decimal

from chaintally import Store, plans
from chaintally.operators import deposits, holders
from tests.chains import (
    BASE_EPOCH_SECONDS,
    ETH,
    A,
    B,
    C,
    ChainBuilder,
    address,
    transaction,
    tx_hash,
)
from tests.compare import as_tuples, assert_same_tuples
from tests.test_boundaries import SECONDS_PER_DAY, flows, mixer


def reference_fifo_holding_times(holder, payments):
    lots = deque()
    matched = 0
    unmatched = 0
    total_holding_time = 0
    holder_payments = [
        (time, sender == holder, amount)
        for sender, receiver, time, amount in payments
        if holder in (sender, receiver)
    ]
    for time, is_outgoing, amount in sorted(holder_payments):
        if not is_outgoing:
            lots.extend([time] * amount)
            continue
        covered = min(amount, len(lots))
        total_holding_time += sum(time - lots.popleft() for _ in range(covered))
        matched = matched + covered
        unmatched = unmatched + amount - covered
    return (
        holder,
        matched,
        unmatched,
        len(lots),
        total_holding_time / matched if matched else None,
        lots[0] if lots else None,
    )


def test_holding_times_match_fifo_reference(spark):
    rng = random.Random(12)
    payments = [
        (*rng.sample("abcdefg", 2), 9000 * rng.randrange(40), rng.randint(1, 30))
        for _ in range(300)
    ]
    payments += [("x", "y", 5, 7), ("y", "z", 5, 7)]
    expected = [
        reference_fifo_holding_times(holder, payments) for holder in "abcdefgxyz"
    ]
    assert_same_tuples(
        as_tuples(holders.compute_holding_times(flows(spark, *payments))), expected
    )


def test_concentration_forward_fills_inactive_holders(spark):
    day1, day2, day9, day30 = (date(2024, 1, day) for day in (1, 2, 9, 30))
    rows = [("debtor", day1, -5), ("a", day2, 10), ("b", day2, 10), ("a", day30, 0)]
    rows += [(f"small {number}", day9, 2) for number in range(10)]
    schema = "address string, day date, net_position decimal(38, 2)"
    positions = spark.createDataFrame(
        [(*row[:2], Decimal(row[2])) for row in rows], schema
    )
    expected = [
        (day1, 0, 0, None, None, None),
        (day2, 2, 20, 1.0, 2, 0.0),
        (day9, 12, 40, 36 / 40, 3, 20 * 8 / 12 / 40),
        (day30, 11, 30, 28 / 30, 4, 10 * 8 / 11 / 30),
    ]
    assert_same_tuples(as_tuples(holders.compute_concentration(positions)), expected)


def test_deposit_time_and_amount_boundaries(spark):
    cases = {
        "same block": (SECONDS_PER_DAY, 95),
        "last second": (0, 95),
        "too early": (-1, 95),
        "lowest share": (1, 100),
        "too much": (1, "100.01"),
        "too little": (1, "94.99"),
    }
    payments = [
        (sender, "d", 5 + time, amount) for sender, (time, amount) in cases.items()
    ]
    forwarded = [
        ("d", "m", 5 + SECONDS_PER_DAY, 95),
        ("d", "m", 5 + SECONDS_PER_DAY, 95),
        ("m", "d", 6, 95),
    ]
    actual = deposits.count_deposits(
        flows(spark, *payments, payments[1], *forwarded), mixer(spark)
    )
    assert sorted(as_tuples(actual)) == [
        ("last second", "d", 2),
        ("lowest share", "d", 1),
    ]


def test_senders_sharing_a_deposit_address_are_clustered(spark, tmp_path):
    chain = ChainBuilder()
    wallet = address(99)
    isolated_sender = address(13)
    payments = [(A, 50), (B, 50), (B, 51), (C, 51), (isolated_sender, 52)]
    chain.block(
        1,
        BASE_EPOCH_SECONDS,
        [
            transaction(i, sender, address(to), ETH)
            for i, (sender, to) in enumerate(payments)
        ],
    )
    chain.block(
        2,
        BASE_EPOCH_SECONDS + 12,
        [transaction(number, address(number), wallet, ETH) for number in (50, 51, 52)],
    )
    for number in (*range(5), 50, 51, 52):
        chain.receipt(number)
    chain.add("exchange_wallets", {"address": wallet})
    actual = plans.deposit_address_clusters(
        spark, chain.write(tmp_path), str(tmp_path / "out")
    )
    assert sorted(as_tuples(actual)) == [
        (A, 1, A, 3, 2),
        (B, 2, A, 3, 2),
        (C, 1, A, 3, 2),
        (isolated_sender, 1, isolated_sender, 1, 1),
    ]
    stored = Store(spark, str(tmp_path / "out")).read("deposit_addresses")
    assert sorted(as_tuples(stored)) == [
        (address(50), A),
        (address(51), A),
        (address(52), isolated_sender),
    ]


def test_swap_netting_is_exact_beyond_38_digits(spark, tmp_path):
    chain, max_amount, (x, y, z) = (
        ChainBuilder(),
        10**38 - 1,
        map(address, (901, 902, 903)),
    )
    legs = {
        1: [
            (x, -max_amount),
            (x, -max_amount),
            (x, max_amount),
            (y, 10**19),
            (y, -1),
            (z, 4),
            (z, -4),
        ],
        2: [(x, -max_amount), (x, -1), (y, max_amount)],
        3: [(x, -1), (y, 1), (z, 1)],
        4: [(x, -1), (y, -1)],
    }
    chain.block(1, BASE_EPOCH_SECONDS, [transaction(number, A, C) for number in legs])
    for number, changes in legs.items():
        chain.receipt(number)
        for contract, change in changes:
            chain.transfer(
                1,
                number,
                *((A, B) if change < 0 else (B, A)),
                abs(change),
                contract_address=contract,
            )
    for contract in (x, y, z):
        chain.add("token_contracts", {"contract_address": contract})
    swaps = plans.token_swaps(spark, chain.write(tmp_path)).drop(
        "block_number", "gas_fee"
    )
    assert sorted(as_tuples(swaps)) == [
        (tx_hash(1)[2:], A, C, x, max_amount, y, 10**19 - 1, 7),
        (tx_hash(2)[2:], A, C, x, None, y, max_amount, 3),
    ]
