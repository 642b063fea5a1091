"""Detect suspicious patterns in token flows: pass-throughs and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.joins import allow_skew_split
from chaintally.operators.ordered import prefix_max, with_prefix_aggregates
from chaintally.runtime import materialize


def detect_pass_throughs(
    token_flows: DataFrame, max_held_seconds: int = 600, min_percent: int = 95
) -> DataFrame:
    """Find flows that forward between `min_percent` and 100% of the sender's latest inflow within `max_held_seconds`.

    An as-of join matches each address and timestamp to the latest preceding inflow.
    Ties on timestamp are broken by the largest amount.
    """
    flows = materialize(token_flows)
    directions_sql = explode_variants_sql(
        {
            "address": "to_address",
            "receipt": "struct(0 - token_amount as negated, transaction_hash, from_address)",
        },
        {"address": "from_address"},
    )
    events = (
        flows.selectExpr("time", directions_sql)
        .groupBy("address", "time")
        .agg(F.min("receipt").alias("receipt"))
    )
    timestamped_inflow = "if(receipt is null, null, struct(time, receipt))"
    with_last_inflow = with_prefix_aggregates(
        events, ["address"], "time", last=prefix_max(timestamped_inflow)
    )
    recent_inflows = with_last_inflow.selectExpr(
        "address as from_address",
        "time",
        "last.receipt.from_address as source_address",
        "last.receipt.transaction_hash as in_hash",
        "0 - last.receipt.negated as in_amount",
        "time - last.time as held_seconds",
    ).filter(F.col("held_seconds") <= max_held_seconds)
    return (
        flows.join(recent_inflows, ["from_address", "time"])
        .filter(
            f"token_amount <= in_amount and token_amount * 100 >= in_amount * {min_percent}"
        )
        .selectExpr(
            "source_address",
            "from_address as middle_address",
            "to_address as target_address",
            "in_hash",
            "transaction_hash as out_hash",
            "in_amount",
            "token_amount as out_amount",
            "held_seconds",
        )
    )


def detect_round_trips(token_flows: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Find cycles of two or three legs that return tokens to their sender within `max_seconds`.

    Flows are assigned to sliding windows of twice that length, so every cycle falls within one window and
    the cost scales linearly with the history. Each leg is one row per window with its distinct timestamps,
    at most one per second of the window regardless of the number of flows.
    """
    time_bucket = f"time div {max_seconds}"
    legs = materialize(
        token_flows.selectExpr(
            "*", f"explode(array({time_bucket} - 1, {time_bucket})) as window"
        )
        .groupBy("window", "from_address", "to_address")
        .agg(F.expr("sort_array(collect_set(time)) as times"))
    )
    two_cycles = _alias_legs(legs, "a", "b").join(
        _alias_legs(legs, "b", "a"), ["window", "a", "b"]
    )
    two_cycles = two_cycles.selectExpr(
        "a as origin", "b as first_stop", "b as last_stop", "array(ab, ba) as legs"
    )
    rotations = [
        {
            "origin": x,
            "first_stop": y,
            "last_stop": z,
            "legs": f"array({x}{y}, {y}{z}, {z}{x})",
        }
        for x, y, z in ("abc", "bca", "cab")
    ]
    three_cycles = _find_triangles(legs).selectExpr(explode_variants_sql(*rotations))
    # For a given start, greedily taking the next timestamp on each remaining leg gives the earliest return.
    return_time = """aggregate(slice(legs, 2, 2), start,
                             (now, times) -> array_min(filter(times, time -> time > now)))"""
    trips = (
        f"transform(legs[0], start -> struct(start, {return_time} - start as seconds))"
    )
    return (
        two_cycles.unionByName(three_cycles)
        .selectExpr(
            "origin",
            "first_stop",
            "last_stop",
            "size(legs) as n_legs",
            f"inline({trips})",
        )
        .filter(F.col("seconds") <= max_seconds)
        .groupBy("origin", "first_stop", "last_stop", "n_legs")
        .agg(
            F.min("start").alias("first_start"),
            F.min("seconds").alias("shortest_seconds"),
        )
    )


def _alias_legs(legs: DataFrame, sender: str, receiver: str) -> DataFrame:
    """Alias the address columns as `sender` and `receiver`, and `times` as the two aliases concatenated."""
    return legs.selectExpr(
        "window",
        f"from_address as {sender}",
        f"to_address as {receiver}",
        f"times as {sender}{receiver}",
    )


def _find_triangles(legs: DataFrame) -> DataFrame:
    """Return each directed triangle a -> b -> c -> a once per window.

    Each triangle is enumerated from its lowest-degree vertex `b` by pairing only legs to higher-degree neighbours.
    A hub therefore never pairs its own legs, and with m legs no vertex has more than sqrt(2m) to pair.
    """
    endpoints = legs.selectExpr(
        "window", "explode(array(from_address, to_address)) as address"
    )
    degrees = allow_skew_split(endpoints.groupBy("window", "address").count())
    ranked = legs
    for side in ("from", "to"):
        side_degrees = degrees.selectExpr(
            "window",
            f"address as {side}_address",
            f"struct(count, address) as {side}_load",
        )
        ranked = ranked.join(side_degrees, ["window", f"{side}_address"])
    ranked = allow_skew_split(
        ranked.selectExpr(*legs.columns, "from_load < to_load as uphill")
    )
    from_higher_degree = _alias_legs(ranked.filter("not uphill"), "a", "b")
    to_higher_degree = _alias_legs(ranked.filter("uphill"), "b", "c")
    return from_higher_degree.join(to_higher_degree, ["window", "b"]).join(
        _alias_legs(legs, "c", "a"), ["window", "c", "a"]
    )
