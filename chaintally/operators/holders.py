"""Token holder concentration and holding times. Running sums are computed in slices to avoid address or day skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.amounts import TOKEN_AMOUNT, sum_token_amounts
from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.joins import allow_skew_split
from chaintally.operators.ordered import prefix_max, with_prefix_aggregates, prefix_sum
from chaintally.runtime import ROWS_PER_TASK, materialize, materialize_with_count
from chaintally.settings import ZERO_ADDRESS

TOP_HOLDERS = 10

_HALF_SHORTFALL = "total_held - held_above - held_above"

# Whether a ranked row starts within the top holders ("top") or within the first half of the total balance ("half").
_CUTOFF_CONDITIONS = {
    "top": f"n_above < {TOP_HOLDERS}",
    "half": f"{_HALF_SHORTFALL} >= 0",
}


def compute_concentration(positions: DataFrame) -> DataFrame:
    """Compute daily holder count, total balance and three concentration metrics from `tokens.compute_daily_positions`.

    Equal balances are ranked together as one level, so an airdrop to millions of addresses is a single row.

    To avoid re-ranking inactive holders every day, adjacent levels are grouped into bands, and a band is aggregated
    only on days when it changes. For each day the band aggregates are ranked first, followed by the levels of the
    two bands that contain the top-holder cutoff and the 50% cutoff.
    """
    positions = materialize(positions.select("address", "day", "net_position"))
    indexed_days = (
        positions.select("day")
        .distinct()
        .withColumn("at", F.row_number().over(Window.orderBy("day")))
    )
    days, n_days = materialize_with_count(indexed_days)

    # A span is ranked about `band_size` times in its band, and a band once per day. The square root balances the two.
    band_size = 2 * math.isqrt(n_days) + 1
    spans = _build_level_spans(positions.join(days, "day"), n_days).orderBy(
        F.desc("holding"), "since"
    )
    spans, n_spans = materialize_with_count(
        spans.selectExpr("*", f"monotonically_increasing_id() div {band_size} as band")
    )
    band_totals = materialize(
        _aggregate_within_bands(spans, n_tasks=1 + n_spans * band_size // ROWS_PER_TASK)
    )
    daily_totals = materialize(
        _aggregate_across_bands(
            band_totals.withColumn("at", F.explode(F.sequence("at", "through")))
        )
    )

    top_held = f"held_above + holding * least(n, {TOP_HOLDERS} - n_above)"
    n_majority = f"n_above + ({_HALF_SHORTFALL}) div holding div 2 + 1"
    metrics = (
        _rank_cutoff_levels(spans, daily_totals)
        .groupBy("at", "n_holders", "total_held", "differences")
        .agg(
            F.expr(
                f"double(max(if({_CUTOFF_CONDITIONS['top']}, {top_held}, null))) as top_held"
            ),
            F.expr(
                f"max(if({_CUTOFF_CONDITIONS['half']}, {n_majority}, null)) as n_majority"
            ),
        )
    )
    return days.join(metrics, "at", "left").selectExpr(
        "day",
        "nvl(n_holders, 0) as n_holders",
        f"cast(nvl(total_held, 0) as {TOKEN_AMOUNT}) as total_held",
        "top_held / double(total_held) as top10_share",
        "n_majority",
        "differences / n_holders / double(total_held) as gini",
    )


def _build_level_spans(positions: DataFrame, n_days: int) -> DataFrame:
    """Return the day index ranges (`since` to `until`) in which `n` addresses have the same positive `holding`."""
    ends_at = F.lead("at", default=n_days + 1).over(
        Window.partitionBy("address").orderBy("at")
    )
    balances = positions.withColumn("ends_at", ends_at).filter(
        f"net_position > 0 and address != '{ZERO_ADDRESS}'"
    )
    deltas_sql = explode_variants_sql(
        {"since": "at", "change": "1"}, {"since": "ends_at", "change": "-1"}
    )
    changes = balances.selectExpr("net_position as holding", deltas_sql).groupBy(
        "holding", "since"
    )
    changes = changes.agg(F.sum("change").alias("change")).filter("change != 0")
    window = Window.partitionBy("holding").orderBy("since")
    spans = changes.withColumns(
        {"until": F.lead("since").over(window) - 1, "n": F.sum("change").over(window)}
    )
    return spans.filter("n > 0").drop("change")


def _expand_levels_by_day(spans: DataFrame, band_days: DataFrame) -> DataFrame:
    """Return the levels for each band and day `at`, with the holder count and balance above them in that band."""
    levels = (
        spans.join(band_days, "band")
        .filter("at between since and until")
        .drop("since", "until")
    )
    window = (
        Window.partitionBy("band", "at")
        .orderBy(F.desc("holding"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {"n_above": "sum(n)", "held_above": "sum(n * holding)"}
    return levels.withColumns(
        {
            name: F.nvl(F.expr(expr).over(window), F.lit(0))
            for name, expr in prefix_sums.items()
        }
    )


def _aggregate_within_bands(spans: DataFrame, n_tasks: int) -> DataFrame:
    """Sum holders, balances and pairwise differences per band and unchanged day range (`at` to `through`)."""
    changes = spans.selectExpr("band", "explode(array(since, until + 1)) as at")
    next_change = F.lead("at").over(Window.partitionBy("band").orderBy("at"))
    intervals = changes.withColumn("through", next_change - 1).filter("through >= at")
    # Repartition explicitly: Spark would size these tasks by the few input spans, not the expanded rows they rank.
    spans, intervals = (df.repartition(n_tasks, "band") for df in (spans, intervals))
    return (
        _expand_levels_by_day(spans.hint("shuffle_hash"), intervals)
        .groupBy("band", "at", "through")
        .agg(
            F.sum("n").alias("n"),
            sum_token_amounts("n * holding").alias("held"),
            F.min("holding").alias("lowest"),
            F.expr("sum(n * double(held_above - n_above * holding)) as differences"),
        )
    )


def _aggregate_across_bands(bands: DataFrame) -> DataFrame:
    """Compute daily totals, summed pairwise differences and the last band matching each of `_CUTOFF_CONDITIONS`."""
    totals = bands.groupBy("at").agg(
        F.sum("n").alias("n_holders"), sum_token_amounts("held").alias("total_held")
    )
    prefix_sums = {"n_above": prefix_sum("n"), "held_above": prefix_sum("held")}
    ranked = with_prefix_aggregates(
        bands.drop("through"), ["at"], "band", **prefix_sums
    )
    ranked = ranked.withColumns(
        {name: F.expr(f"nvl({name}, 0)") for name in prefix_sums}
    )
    # Both terms are relative to the band's minimum balance, so that no decimal product exceeds the daily total.
    cross_band_diffs = "n * double(held_above - n_above * lowest) - n_above * double(held - n * lowest)"
    cutoff_columns = (
        F.expr(f"max(if({condition}, {column}, null)) as {name}_{column}")
        for name, condition in _CUTOFF_CONDITIONS.items()
        for column in ("band", *prefix_sums)
    )
    by_day = ranked.join(allow_skew_split(totals), "at").groupBy(
        "at", "n_holders", "total_held"
    )
    return by_day.agg(
        F.expr(f"sum(differences + ({cross_band_diffs})) as differences"),
        *cutoff_columns,
    )


def _rank_cutoff_levels(spans: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Rank the levels in the cutoff bands from `_aggregate_across_bands` against all holders on the same day."""
    cutoffs = (
        {
            "band": f"{name}_band",
            "n_before": f"{name}_n_above",
            "held_before": f"{name}_held_above",
        }
        for name in _CUTOFF_CONDITIONS
    )
    cutoff_bands = daily_totals.selectExpr(
        "at", "n_holders", "total_held", "differences", explode_variants_sql(*cutoffs)
    ).distinct()
    global_prefix_sums = {
        "n_above": F.expr("n_before + n_above"),
        "held_above": F.expr("held_before + held_above"),
    }
    return _expand_levels_by_day(spans, cutoff_bands).withColumns(global_prefix_sums)


def compute_holding_times(token_flows: DataFrame) -> DataFrame:
    """Compute each address's matched and unbacked outflow and its mean holding time under FIFO accounting.

    Lots are not matched individually. The unbacked outflow at any time is the largest deficit of the running
    balance so far. The amount-weighted holding time is the area between the cumulative inflow and cumulative
    matched outflow curves, capped at the final matched outflow.
    """
    directions_sql = explode_variants_sql(
        {"address": "to_address", "received": "token_amount"},
        {"address": "from_address", "sent": "token_amount"},
    )
    events = token_flows.selectExpr("time", directions_sql).groupBy("address", "time")
    events = materialize(
        events.agg(
            sum_token_amounts("received").alias("received"),
            sum_token_amounts("sent").alias("sent"),
        )
    )
    prior_totals = with_prefix_aggregates(
        events,
        ["address"],
        "time",
        in_before=prefix_sum("received"),
        out_before=prefix_sum("sent"),
    )
    cumulative_exprs = (
        "nvl(in_before, 0) + received as inflow",
        "nvl(out_before, 0) + sent as outflow",
    )
    running_totals = materialize(
        prior_totals.selectExpr("address", "time", *cumulative_exprs)
    )
    final_totals = running_totals.groupBy("address").agg(
        F.expr("greatest(max(outflow - inflow), 0) as unbacked"),
        F.expr("max(outflow) - greatest(max(outflow - inflow), 0) as matched"),
        F.expr("max(inflow) as received"),
    )
    aggregates = {
        "last": prefix_max("struct(time, inflow, outflow)"),
        "deepest": prefix_max("outflow - inflow"),
    }
    intervals = with_prefix_aggregates(
        running_totals, ["address"], "time", **aggregates
    ).join(allow_skew_split(final_totals), "address")
    pending_outflow = (
        "least(last.inflow, matched) - (last.outflow - greatest(deepest, 0))"
    )
    holding_stats = intervals.groupBy(*final_totals.columns).agg(
        F.expr(f"nvl(sum(double({pending_outflow}) * (time - last.time)), 0) as area"),
        F.expr("min(if(inflow > matched, time, null)) as held_since"),
    )
    return holding_stats.selectExpr(
        "address",
        "matched",
        "unbacked",
        "received - matched as still_held",
        "try_divide(area, double(matched)) as mean_held_seconds",
        "held_since",
    )
