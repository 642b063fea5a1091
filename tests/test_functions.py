"""Test column expressions against exact Python arithmetic. The malformed inputs are synthetic."""

import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

from chaintally.functions.amounts import parse_coin_amount, parse_token_amount
from chaintally.functions.buckets import bucket_number, bucket_start
from chaintally.functions.clock import to_local_timestamp, period_start
from chaintally.functions.hextext import (
    hex_to_decimal_string,
    is_address,
    is_amount,
    is_hash,
    parse_uint32,
)
from tests.chains import BASE_EPOCH_SECONDS

BOUNDARY_VALUES = [
    limit + offset
    for limit in (1, 2**32, 2**53, 2**63, 2**64, 10**38, 2**128, 2**256)
    for offset in (-1, 0, 1)
]
MALFORMED_QUANTITIES = [
    None,
    "",
    "0",
    "12",
    "x1",
    "0xg",
    "0x1g",
    "0x-1",
    "0x 1",
    " 0x1",
    "0x1 ",
    "0x1\n",
    "0x１",
    "0x0x1",
    "0xé",
]


def parse_below_limit(text, limit):
    if text is None or not re.fullmatch("0[xX][0-9a-fA-F]*", text):
        return None
    value = int("0" + text[2:], 16)
    return value if value < limit else None


def test_hex_quantities_decode_exactly_or_are_rejected(spark):
    rng = random.Random(1)
    values = BOUNDARY_VALUES + [
        rng.getrandbits(rng.randrange(1, 135)) for _ in range(1500)
    ]
    hex_formats = (
        "0x{:x}",
        "0X{:X}",
        "0x{:016x}",
        "0x{:017x}",
        "0x{:064X}",
        "0x{:0301x}",
    )
    texts = [*MALFORMED_QUANTITIES, "0x", "0x-" + "f" * 31, "0x" + "é" * 40]
    texts += [
        hex_format.format(value) for value in values for hex_format in hex_formats
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text",
        parse_uint32("text"),
        is_amount("text"),
        hex_to_decimal_string("text"),
        parse_coin_amount("text", 18),
    )
    for text, uint32_value, is_valid, decimal_string, coin_amount in df.collect():
        amount = parse_below_limit(text, 10**38)
        assert uint32_value == parse_below_limit(text, 2**32), text
        assert is_valid is (amount is not None), text
        if is_valid:
            assert (decimal_string, coin_amount) == (str(amount), amount / 10**18), text


def test_hashes_and_addresses_require_exact_length(spark):
    bodies = [digit * size for digit in "aF0" for size in (39, 40, 41, 63, 64, 65)]
    bodies += [
        "a" * (size - 1) + invalid_char
        for size in (39, 40, 63, 64)
        for invalid_char in "g \n-é１"
    ]
    texts = MALFORMED_QUANTITIES + [
        prefix + body for prefix in ("0x", "0X", "00", "") for body in bodies
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, is_valid_hash, is_valid_address in df.select(
        "text", is_hash("text"), is_address("text")
    ).collect():
        assert is_valid_hash is bool(
            re.fullmatch("0[xX][0-9a-fA-F]{64}", text or "")
        ), text
        assert is_valid_address is bool(
            re.fullmatch("0[xX][0-9a-fA-F]{40}", text or "")
        ), text


def test_token_amounts_round_half_even_without_double_rounding(spark):
    rng, cases = random.Random(2), []
    for decimals in [None, -(2**31), -1, *range(40), 255, 2**31 - 1]:
        half_cent = 5 * 10 ** min(max((decimals or 0) - 3, 0), 35)
        near_ties = [
            multiplier * half_cent + offset
            for multiplier in (1, 3, 5, 7)
            for offset in (-1, 0, 1)
        ]
        other_values = [0, 10**36 - 1, 10**36, 10**38 - 1]
        other_values += [rng.randrange(10 ** rng.randrange(1, 39)) for _ in range(20)]
        cases += [(str(units), decimals) for units in near_ties + other_values]
    df = spark.createDataFrame(cases, "units string, decimals int")
    for units, decimals, amount in df.select(
        "*", parse_token_amount("units", "decimals")
    ).collect():
        cents = (
            round(Fraction(int(units) * 100, 10**decimals))
            if decimals in range(39)
            else 10**38
        )
        assert amount == (Decimal(f"{cents}e-2") if cents < 10**38 else None), (
            units,
            decimals,
        )


def test_local_timestamp_ignores_session_time_zone(spark):
    session_dst_gap = int(
        datetime(2024, 3, 10, 2, 30, tzinfo=ZoneInfo("Europe/Madrid")).timestamp()
    )
    instants = [
        0,
        BASE_EPOCH_SECONDS,
        BASE_EPOCH_SECONDS + 3600,
        session_dst_gap,
        2**31,
        2**32 - 1,
    ]
    df = spark.createDataFrame([(instant,) for instant in instants], "instant bigint")
    df = df.withColumn("clock", to_local_timestamp("instant", "Europe/Madrid"))
    df = df.select("*", period_start("clock", "hour"), period_start("clock", "month"))
    for instant, local_time, hour, month in df.collect():
        assert local_time == datetime.fromtimestamp(
            instant, ZoneInfo("Europe/Madrid")
        ).replace(tzinfo=None)
        assert hour == local_time.replace(minute=0, second=0)
        assert month == hour.replace(day=1, hour=0)


def test_buckets_round_down_for_positive_and_negative_values(spark):
    df = spark.range(-25, 25).union(spark.range(2**62, 2**62 + 12))
    for value, start, number in df.select(
        "id", bucket_start("id", 10), bucket_number("id", 10)
    ).collect():
        assert (start, number) == (value // 10 * 10, value // 10)
