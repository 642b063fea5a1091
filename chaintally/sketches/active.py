"""Estimate distinct active addresses over any date range using daily HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.buckets import bucket_start
from chaintally.functions.clock import to_local_date
from chaintally.settings import DEFAULTS, Settings

# 2^14 registers take at most 16 kB per sketch and have a standard error of 0.8%.
REGISTER_BITS = 14


def build_daily_sketches(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the transaction count and a sketch of senders and receivers per local date and block partition."""
    keys = {
        "day": to_local_date("timestamp", settings.time_zone),
        "first_block": bucket_start("block_number", settings.live_part_blocks),
    }
    sketches = (
        transactions.withColumns(keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_transactions"),
            F.hll_sketch_agg("from_address", REGISTER_BITS).alias("senders"),
            F.hll_sketch_agg("to_address", REGISTER_BITS).alias("receivers"),
        )
    )
    return sketches.select(
        *keys, "n_transactions", F.hll_union("senders", "receivers").alias("addresses")
    )


def estimate_trailing_active(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate active addresses for each day and for the trailing window of `days` calendar days ending on it."""
    exploded = sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) as age")
    estimates = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.expr("sum(if(age = 0, n_transactions, null)) as n_transactions"),
        F.expr(
            "hll_sketch_estimate(hll_union_agg(if(age = 0, addresses, null))) as active_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias(
            f"active_{days}_days"
        ),
    )
    return estimates.filter("n_transactions is not null")


def estimate_active_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated `active` address count from `start_date` to `end_date`, inclusive."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("active")
    )
