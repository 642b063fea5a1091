"""Measure the direct and indirect exposure of addresses to watchlisted mixers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.clock import SECONDS_PER_DAY
from chaintally.functions.rows import explode_variants_sql
from chaintally.operators.numbering import AddressIndex
from chaintally.operators.ordered import prefix_max, with_prefix_aggregates, prefix_sum
from chaintally.operators.watchlist import with_watchlist_flags
from chaintally.runtime import IterationCheckpointer, materialize, union_all

# A pool groups deposits and payouts by mixer, asset and exact amount.
_POOL_KEYS = ["asset", "mixer_address", "amount", "token_amount"]


def compute_exposure(flows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Aggregate direct flows with watchlisted addresses, and their share of volume, per asset and unlisted address."""
    sides_sql = explode_variants_sql(
        *(
            {
                "address": f"{side}_address",
                "is_listed": f"{side}_listed",
                "listed_peer": f"if({peer_side}_listed, {peer_side}_address, null)",
                "outgoing": outgoing,
            }
            for side, peer_side, outgoing in (
                ("from", "to", "true"),
                ("to", "from", "false"),
            )
        )
    )
    address_flows = with_watchlist_flags(flows, watchlist).selectExpr(
        "asset", "amount", sides_sql
    )
    totals = (
        address_flows.filter("not is_listed")
        .groupBy("asset", "address")
        .agg(
            F.count("listed_peer").alias("n_listed_flows"),
            F.count_distinct("listed_peer").alias("n_listed_peers"),
            F.expr(
                "sum(if(listed_peer is not null and outgoing, amount, 0)) as sent_to_listed"
            ),
            F.expr(
                "sum(if(listed_peer is not null and not outgoing, amount, 0)) as received_from_listed"
            ),
            F.expr("sum(if(listed_peer is null, amount, 0)) as with_others"),
        )
    )
    listed_volume = F.col("sent_to_listed") + F.col("received_from_listed")
    exposed = totals.filter("n_listed_flows > 0")
    return exposed.withColumn(
        "listed_share", listed_volume / (listed_volume + F.col("with_others"))
    ).drop("with_others")


def find_payout_candidates(
    flows: DataFrame, watchlist: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """For each watchlisted mixer payout, summarize deposits of the same amount in the preceding `lookback_seconds`.

    Avoids a range join between payouts and deposits. Each deposit and depositor emits +1 on entering the
    lookback window and -1 on expiry, and each payout is joined to its pool's running totals at payout time.
    """
    mixer_flows = materialize(
        with_watchlist_flags(flows, watchlist).filter("from_listed or to_listed")
    )
    payouts = mixer_flows.filter("from_listed").withColumnRenamed(
        "from_address", "mixer_address"
    )
    deposits = mixer_flows.filter("to_listed").withColumnRenamed(
        "to_address", "mixer_address"
    )

    deposit_deltas_sql = explode_variants_sql(
        {"time": "time", "deposits": "1", "depositor": "from_address"},
        {"time": f"time + {lookback_seconds}", "deposits": "-1"},
    )
    deltas = union_all(
        [
            deposits.selectExpr(*_POOL_KEYS, deposit_deltas_sql),
            _depositor_deltas(deposits, lookback_seconds),
            payouts.select(*_POOL_KEYS, "time"),
        ]
    )
    deltas_by_time = deltas.groupBy(*_POOL_KEYS, "time").agg(
        F.sum("deposits").alias("deposits"),
        F.sum("depositors").alias("depositors"),
        F.max("depositor").alias("depositor"),
    )
    pool_totals = with_prefix_aggregates(
        deltas_by_time,
        _POOL_KEYS,
        "time",
        n_deposits=prefix_sum("deposits"),
        n_depositors=prefix_sum("depositors"),
        last_deposit=prefix_max("if(depositor is null, null, struct(time, depositor))"),
    )
    return payouts.join(pool_totals, [*_POOL_KEYS, "time"]).selectExpr(
        "asset",
        "mixer_address",
        "to_address",
        "transaction_hash",
        "time as payout_time",
        "amount",
        "coalesce(n_deposits, 0) as n_deposits",
        "coalesce(n_depositors, 0) as n_depositors",
        "if(n_depositors = 1, last_deposit.depositor, null) as sole_depositor",
    )


def _depositor_deltas(deposits: DataFrame, lookback_seconds: int) -> DataFrame:
    """Emit +1 when a depositor enters a pool's lookback window and -1 when it leaves.

    Time is bucketed into periods of `lookback_seconds`. Within a period, a depositor is active `until` its last
    deposit from the previous period expires, and `since` its first deposit in the current period. If the two
    intervals touch or overlap, no deltas are emitted.
    """
    periods_sql = explode_variants_sql(
        {"period": f"time div {lookback_seconds}", "since": "time"},
        {
            "period": f"time div {lookback_seconds} + 1",
            "until": f"time + {lookback_seconds}",
        },
    )
    intervals = (
        deposits.selectExpr(*_POOL_KEYS, "from_address", periods_sql)
        .groupBy(*_POOL_KEYS, "from_address", "period")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .filter("since is null or until is null or until < since")
    )
    deltas_sql = explode_variants_sql(
        {"time": "since", "depositors": "1"}, {"time": "until", "depositors": "-1"}
    )
    return intervals.selectExpr(*_POOL_KEYS, deltas_sql).filter("time is not null")


def compute_taint_shares(
    flows: DataFrame, watchlist: DataFrame, intermediaries: int = 5
) -> DataFrame:
    """Compute the share of each unlisted address's inflows that traces back to watchlisted addresses.

    A flow from a watchlisted address is fully tainted. Any other flow inherits the tainted share of its
    sender's prior inflows. Each iteration propagates the shares through one more intermediary. Each
    (asset, address) pair is encoded as a numeric ID to reduce shuffle and checkpoint size.
    """
    payments = flows.groupBy("asset", "from_address", "to_address", "time").agg(
        F.sum("amount").alias("amount")
    )
    address_index = AddressIndex(
        materialize(with_watchlist_flags(payments, watchlist)), "asset"
    )
    checkpointer = IterationCheckpointer(flows.sparkSession)
    shares = checkpointer.advance(
        address_index.edges().withColumn("share", F.expr("double(from_listed)"))
    )
    for _ in range(intermediaries):
        propagated = shares.drop("share").join(
            _tainted_holdings(shares), ["from_address", "time"], "left"
        )
        shares = checkpointer.advance(
            propagated.withColumn(
                "share", F.expr("if(from_listed, 1, coalesce(share, 0))")
            )
        )
    receivers = (
        shares.filter("not to_listed")
        .groupBy(F.col("to_address").alias("address"))
        .agg(
            F.sum("amount").alias("received"), F.expr("sum(amount * share) as tainted")
        )
        .filter("tainted > 0")
    )
    return address_index.named(receivers, "address").withColumn(
        "taint_share", F.expr("least(tainted / received, 1)")
    )


def _tainted_holdings(shares: DataFrame) -> DataFrame:
    """Return the tainted share of prior inflows for each sender and payment time, omitting zero shares."""
    sides_sql = explode_variants_sql(
        {
            "address": "to_address",
            "inflow": "amount",
            "tainted_inflow": "amount * share",
        },
        {"address": "from_address", "pays": "true"},
    )
    flows_by_time = (
        shares.selectExpr("time", sides_sql)
        .groupBy("address", "time")
        .agg(
            *(F.sum(name).alias(name) for name in ("inflow", "tainted_inflow")),
            F.max("pays").alias("pays"),
        )
    )
    running_totals = with_prefix_aggregates(
        flows_by_time,
        ["address"],
        "time",
        received=prefix_sum("inflow"),
        tainted=prefix_sum("tainted_inflow"),
    )
    return running_totals.filter("pays and tainted > 0").selectExpr(
        "address as from_address", "time", "least(tainted / received, 1) as share"
    )
