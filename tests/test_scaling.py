"""Test the query plans and fallbacks that let jobs scale to large, skewed input."""

import random
import re

import pytest
from pyspark.sql import functions as F

from chaintally import plans
from chaintally.operators import enrich, joins, ordered, versions
from chaintally.operators.ordered import (
    prefix_max,
    prefix_min,
    with_prefix_aggregates,
    prefix_sum,
)
from tests.compare import (
    as_tuples,
    assert_same_rows,
    assert_same_tuples,
    run_expected_sql,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_prefix_aggregates_match_naive_scan(spark):
    rng = random.Random(8)
    slice_width = 2**ordered.SLICE_BITS
    positions = [
        slice_number * slice_width + offset
        for slice_number in (-3, -1, 0, 1, 2, 10**9)
        for offset in (-1, 0, 1, 77)
    ]
    rows = [
        (key, position, rng.choice([None, *range(9)]))
        for key in "abc"
        for position in rng.sample(positions, 15)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                *(
                    (sum(preceding), max(preceding), min(preceding))
                    if preceding
                    else [None] * 3
                ),
            )
        )

    df = spark.createDataFrame(rows, "key string, place bigint, value int")
    actual = with_prefix_aggregates(
        df,
        ["key"],
        "place",
        a=prefix_sum("value"),
        b=prefix_max("value"),
        c=prefix_min("value"),
    )
    assert_same_tuples(as_tuples(actual), expected)


def test_baseline_excludes_blocks_outside_lookback_window(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        plans.activity_spikes(spark, data_dir),
        run_expected_sql("activity_spikes", data_dir),
    )


def test_prefilter_broadcasts_only_within_size_limit(spark, monkeypatch, conf):
    conf(NO_BROADCAST)
    assert "BroadcastHashJoin" in executed_plan(
        joins.prefilter(spark.range(100), "id", spark.range(10))
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    filtered = joins.prefilter(spark.range(100), "id", spark.range(10))
    assert "Broadcast" not in executed_plan(filtered) and filtered.count() == 10


def test_hot_key_is_split_when_joined_to_an_aggregate(spark, conf):
    conf(NO_BROADCAST | TINY_PARTITIONS)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "sha(string(id)) as filler"
    )
    totals = spark.range(60_000).groupBy(F.expr("id div 2 as key")).count()
    assert "skew=true" not in executed_plan(df.join(totals, "key"))
    assert "skew=true" in executed_plan(df.join(joins.allow_skew_split(totals), "key"))


def test_skewed_block_is_split_despite_downstream_group_by_block(spark, conf):
    conf(NO_BROADCAST | TINY_PARTITIONS)
    numbers = spark.range(30_000, numPartitions=8)
    logs = numbers.selectExpr(
        "if(id % 3 = 0, 0, id) as block_number",
        "'0x' as block_hash",
        "sha(string(id)) payload",
    )
    fetches = numbers.selectExpr(
        "id as block_number",
        "'0x' as block_hash",
        "'0x1' as block_time",
        "id as fetched_at",
    )
    canonical_logs = versions.filter_canonical_logs(
        logs, versions.latest_per_block(fetches)
    )
    assert "skew=true" in executed_plan(canonical_logs.groupBy("block_number").count())


def test_skewed_transaction_is_split_in_enrichment_join(spark, conf):
    conf(NO_BROADCAST | TINY_PARTITIONS)

    def make_join_input(key_expr, *columns):
        keys = (
            f"string({key_expr}) as transaction_hash",
            f"{key_expr} as block_number",
            f"{key_expr} as timestamp",
        )
        address_columns = (
            "sha(string(id)) as from_address",
            "sha(string(-id)) as to_address",
        )
        return spark.range(30_000, numPartitions=8).selectExpr(
            *keys, *address_columns, *columns
        )

    transactions = make_join_input(
        "id", "1d as value", "1d as gas_price", "1L as gas_used", "1d as gas_fee"
    )
    transfers = make_join_input("if(id % 3 = 0, 0, id)", "1.00 as value_usdt")
    assert "skew=true" in executed_plan(enrich.enriched(transactions, transfers))
