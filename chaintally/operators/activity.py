"""Chain activity metrics by period, block and sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.amounts import sum_token_amounts
from chaintally.functions.clock import to_local_date, to_local_timestamp, period_start
from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.enrich import with_aggregated_transfers
from chaintally.operators.ordered import prefix_max, with_prefix_aggregates, prefix_sum
from chaintally.runtime import materialize, union_all
from chaintally.settings import DEFAULTS, ZERO_ADDRESS, Settings

TIME_GRAINS = ("hour", "day", "month")
ROLES = ("tx_from", "tx_to", "log_from", "log_to")


def _explode_time_grains(hourly: DataFrame) -> DataFrame:
    periods = [
        F.struct(
            F.lit(grain).alias("level"),
            period_start("hour", grain).alias("period_start"),
        )
        for grain in TIME_GRAINS
    ]
    return hourly.select("*", F.inline(F.array(*periods))).drop("hour")


def rollup_activity(
    transactions: DataFrame, transfers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate counts, volumes and fees per local hour, day and month.

    Rows are pre-aggregated by hour before being exploded per time grain. All measures, including block counts,
    are additive from there except distinct senders, which are recounted from each hour's deduplicated senders.
    """
    df = with_aggregated_transfers(
        transactions, transfers, "count(*) as n_transfers", "sum(value_usdt) as usdt"
    )
    df = df.withColumn(
        "wall_clock", to_local_timestamp("timestamp", settings.time_zone)
    )
    measures = (
        "block_number",
        "from_address",
        "value",
        "gas_fee",
        "n_transfers",
        "usdt",
    )
    facts = materialize(
        df.select(period_start("wall_clock", "hour").alias("hour"), *measures)
    )

    hourly_totals = facts.groupBy("hour").agg(
        F.count("*").alias("n_transactions"),
        F.count_distinct("block_number").alias("n_blocks"),
        F.sum("value").alias("eth_volume"),
        F.sum("gas_fee").alias("gas_fees"),
        F.expr("coalesce(sum(n_transfers), 0) as n_transfers"),
        F.sum("usdt").alias("usdt"),
    )
    sender_counts = (
        _explode_time_grains(facts.select("hour", "from_address").distinct())
        .groupBy("level", "period_start")
        .agg(F.count_distinct("from_address").alias("n_senders"))
    )
    sum_cols = (
        "n_transactions",
        "n_blocks",
        "n_senders",
        "eth_volume",
        "gas_fees",
        "n_transfers",
    )
    return (
        union_all([_explode_time_grains(hourly_totals), sender_counts])
        .groupBy("level", "period_start")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            sum_token_amounts("usdt").alias("usdt_volume"),
        )
    )


def rank_daily_top_addresses(
    enriched: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the most frequent addresses per day and role. Spark applies the rank limit before the window shuffle."""
    roles_sql = explode_variants_sql(
        *({"role": f"'{role}'", "address": f"{role}_address"} for role in ROLES)
    )
    counts = (
        enriched.selectExpr("date(timestamp) as day", roles_sql)
        .filter("address is not null or role = 'tx_to'")
        .groupBy("day", "role", "address")
        .agg(F.count("*").alias("n_transactions"))
        .filter(F.col("n_transactions") >= settings.min_count)
    )
    window = Window.partitionBy("day", "role").orderBy(
        F.desc("n_transactions"), F.asc_nulls_last("address")
    )
    ranked = counts.select(
        "day",
        "role",
        F.row_number().over(window).alias("position"),
        "address",
        "n_transactions",
    )
    return ranked.filter(F.col("position") <= settings.top_k)


def detect_spikes(
    transactions: DataFrame, history_blocks: int = 100, factor: int = 2
) -> DataFrame:
    """Flag blocks whose transaction count exceeds `factor` times the mean of the previous `history_blocks` blocks.

    The trailing sum is the difference of two running totals, computed with a self-join on the block ordinal.
    """
    blocks = transactions.groupBy("block_number").agg(
        F.count("*").alias("n_transactions")
    )
    running_totals = with_prefix_aggregates(
        blocks,
        [],
        "block_number",
        ordinal=prefix_sum("1"),
        before=prefix_sum("n_transactions"),
    )
    running_totals = running_totals.fillna(0, ["ordinal", "before"])
    lagged_totals = running_totals.selectExpr(
        f"ordinal + {history_blocks} as ordinal", "before as expired"
    )
    trailing_totals = running_totals.join(lagged_totals, "ordinal", "left").selectExpr(
        "*",
        f"least(ordinal, {history_blocks}) as n_earlier",
        "before - coalesce(expired, 0) as earlier_total",
    )
    return trailing_totals.selectExpr(
        "block_number",
        "n_transactions",
        "try_divide(earlier_total, n_earlier) as baseline",
        f"n_transactions * n_earlier > {factor} * earlier_total as is_spike",
    )


def detect_bursts(
    transactions: DataFrame, max_gap_seconds: int = 60, min_transactions: int = 2
) -> DataFrame:
    """Sessionise each sender's transactions into bursts with no gap longer than `max_gap_seconds`.

    A session window would sort all of a sender's rows in one task. Instead, `with_prefix_aggregates` finds
    the burst start for each distinct sender and timestamp, and the rest is a plain aggregation.
    """
    join_keys = ["from_address", "timestamp"]
    calls = materialize(transactions.select(*join_keys, "to_address", "gas_fee"))
    sender_times = calls.select(*join_keys).distinct()
    sender_times = with_prefix_aggregates(
        sender_times, ["from_address"], "timestamp", previous=prefix_max("timestamp")
    )
    start_sql = f"if(timestamp - previous <= {max_gap_seconds}, null, timestamp)"
    sender_times = with_prefix_aggregates(
        sender_times, ["from_address"], "timestamp", last_opening=prefix_max(start_sql)
    )
    burst_starts = sender_times.selectExpr(
        *join_keys, f"coalesce({start_sql}, last_opening) as start_time"
    )
    return (
        calls.join(burst_starts, join_keys)
        .groupBy("from_address", "start_time")
        .agg(
            F.max("timestamp").alias("end_time"),
            F.count("*").alias("n_transactions"),
            F.count_distinct("to_address").alias("n_receivers"),
            F.sum("gas_fee").alias("gas_fees"),
        )
        .filter(F.col("n_transactions") >= min_transactions)
    )


def compute_retention(
    transactions: DataFrame, token_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily retention of transaction senders and token senders, in cohorts by first active day.

    Window partitions (by sender or role) have one row per day. Timestamps are capped at 2^32, so under 50,000 rows.
    """
    tx_senders = transactions.select(
        F.lit("tx_from").alias("role"),
        "from_address",
        to_local_date("timestamp", settings.time_zone).alias("day"),
    )
    senders = tx_senders.union(
        token_rows.selectExpr("'log_from'", "log_from_address", "date(timestamp)")
    )
    daily_active = senders.filter(F.col("from_address") != ZERO_ADDRESS).distinct()
    cohorts = daily_active.withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("role", "from_address"))
    )
    counts = materialize(cohorts.groupBy("role", "cohort_day", "day").count())

    later_days_window = Window.partitionBy("role").orderBy(F.desc("day"))
    cohort_sizes = counts.groupBy("role", "day").agg(
        F.expr("sum(if(cohort_day = day, count, 0)) as cohort_size")
    )
    cohort_days = cohort_sizes.withColumn(
        "later_days", F.collect_list("day").over(later_days_window)
    ).filter("cohort_size > 0")
    date_spine = cohort_days.selectExpr(
        "role", "day as cohort_day", "cohort_size", "explode(later_days) as day"
    )
    return date_spine.join(counts, ["role", "cohort_day", "day"], "left").selectExpr(
        "role",
        "cohort_day",
        "day",
        "datediff(`day`, cohort_day) as days_since",
        "cohort_size",
        "nvl(count, 0) as n_active",
        "nvl(count, 0) / cohort_size as retention",
    )
