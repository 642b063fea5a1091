"""Test graph algorithms on topologies absent from the samples: long paths, hubs, planted communities and empty graphs."""

import random
from collections import Counter
from itertools import combinations

import pyarrow.dataset
import pytest

from chaintally import plans, runtime
from chaintally.graph import links
from chaintally.graph.communities import modularity_communities
from chaintally.graph.components import connected_components
from chaintally.graph.core import k_core
from chaintally.graph.rank import page_rank
from chaintally.graph.reach import earliest_arrivals, hops_from_watchlist
from chaintally.operators import joins
from tests.chains import address
from tests.compare import (
    as_tuples,
    assert_same_rows,
    assert_same_tuples,
    run_expected_sql,
)


def flows(spark, edges):
    rows = [
        ("eth", address(sender), address(receiver), time[0] if time else 0)
        for sender, receiver, *time in edges
    ]
    return spark.createDataFrame(
        rows, "asset string, from_address string, to_address string, time bigint"
    )


def make_watchlist(spark, *nodes):
    return spark.createDataFrame([(address(node),) for node in nodes], "address string")


def test_long_path_is_one_component(spark):
    edges = [(node, node + 1) for node in range(300)] + [(1000, 1001)]
    expected = [(address(node), address(0), 301) for node in range(301)]
    expected += [(address(node), address(1000), 2) for node in (1000, 1001)]
    assert_same_tuples(as_tuples(connected_components(flows(spark, edges))), expected)


def test_hops_break_ties_by_smallest_source_address(spark):
    edges = [(2, 10), (1, 10), (10, 11), (3, 11), (11, 2), (12, 4), (11, 13)]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (10, 1, 1),
        (11, 1, 3),
        (13, 2, 3),
    ]
    hops_df = hops_from_watchlist(
        flows(spark, edges), make_watchlist(spark, 1, 2, 3, 4, 5)
    )
    assert sorted(as_tuples(hops_df)) == [
        (address(node), hops, address(source)) for node, hops, source in expected
    ]


def test_earlier_arrival_via_longer_path_reaches_downstream_nodes(spark):
    edges = [
        (1, 4, 50),
        (1, 2, 0),
        (2, 3, 20),
        (3, 4, 30),
        (4, 5, 40),
        (5, 6, 40),
        (3, 1, 25),
    ]
    arrivals_df = earliest_arrivals(flows(spark, edges), make_watchlist(spark, 1))
    expected = [(2, 0, 1), (3, 20, 2), (4, 30, 3), (5, 40, 4)]
    assert sorted(as_tuples(arrivals_df)) == [
        ("eth", address(node), time, address(parent)) for node, time, parent in expected
    ]


@pytest.fixture
def rows_written(monkeypatch):
    """Return a callable that counts the rows materialized so far in the test."""
    folders = []
    original_scratch_folder = runtime.scratch_folder

    def record_scratch_folder(*args):
        folders.append(original_scratch_folder(*args))
        return folders[-1]

    monkeypatch.setattr(runtime, "scratch_folder", record_scratch_folder)
    return lambda: sum(
        pyarrow.dataset.dataset(folder).count_rows() for folder in folders
    )


CROWD, TAIL = range(1000, 4000), 30


@pytest.mark.parametrize(
    ("search", "column"),
    [(hops_from_watchlist, "hops"), (earliest_arrivals, "first_reached")],
)
def test_long_path_traversal_avoids_rewriting_settled_nodes(
    spark, rows_written, search, column
):
    edges = [(0, node, 1) for node in CROWD] + [
        (node, node + 1, node + 1) for node in range(TAIL)
    ]
    actual = dict(
        search(flows(spark, edges), make_watchlist(spark, 0))
        .filter(f"{column} > 0")
        .select("address", column)
        .collect()
    )
    assert actual == {address(receiver): time for _, receiver, time in edges}
    assert rows_written() < 4 * len(CROWD)


def test_k_core_prunes_long_tail_without_rewriting_core(spark, rows_written):
    edges = [(hub, node) for hub in range(3) for node in CROWD]
    edges += [(node, node - offset) for node in range(3, 3 + TAIL) for offset in (1, 2)]
    core_degrees = dict(
        k_core(flows(spark, edges)).select("address", "core_degree").collect()
    )
    assert core_degrees == {address(hub): len(CROWD) for hub in range(3)} | {
        address(node): 3 for node in CROWD
    }
    # Edges are written in both directions, once initially and once in each of three pruning passes.
    assert rows_written() < 4 * 2 * len(edges) + 2 * len(CROWD)


def test_k_core_cascades_node_removals(spark):
    clique_edges = list(combinations(range(4), 2))
    tail_edges = [(node, node - offset) for node in range(4, 8) for offset in (1, 2)]
    core_df = k_core(flows(spark, clique_edges + tail_edges + [(1, 0)]))
    assert sorted(as_tuples(core_df)) == [
        (address(node), 3, degree) for node, degree in enumerate([3, 3, 4, 5])
    ]


def test_page_rank_with_sharded_hubs_matches_broadcast_join(spark, monkeypatch, conf):
    rng = random.Random(4)
    flows_df = flows(
        spark,
        [
            (rng.choice([0, rng.randrange(40)]), rng.randrange(40, 90))
            for _ in range(200)
        ],
    )
    broadcast_ranks = page_rank(flows_df, iterations=3).toArrow()

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(links, "SHARD_EDGES", 5)
    conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(page_rank(flows_df, iterations=3), broadcast_ranks)
    assert sum(broadcast_ranks["score"].to_pylist()) == pytest.approx(1)


def test_page_rank_iterations_use_numeric_ids(spark, written):
    scores = dict(
        page_rank(flows(spark, [(1, 2), (2, 3), (3, 1)]), iterations=4).collect()
    )
    assert scores == pytest.approx({address(node): 1 / 3 for node in (1, 2, 3)})
    assert not any("string" in dict(df.dtypes).values() for df in written[-4:])


def test_detects_planted_communities_after_repartitioning(spark):
    clique_edges = [
        edge
        for start in (0, 10, 20)
        for edge in combinations(range(start, start + 5), 2)
    ]
    flows_df = flows(spark, clique_edges)
    expected = [
        (address(start + offset), 4, address(start), 5)
        for start in (0, 10, 20)
        for offset in range(5)
    ]
    assert (
        sorted(as_tuples(modularity_communities(flows_df.repartition(5)))) == expected
    )


def test_community_levels_store_each_edge_once_with_numeric_ids(spark, written):
    communities_df = modularity_communities(flows(spark, combinations(range(5), 2)))
    assert sorted(as_tuples(communities_df)) == [
        (address(node), 4, address(0), 5) for node in range(5)
    ]
    _, *levels = (df for df in written if "to_address" in df.columns)
    assert not any("string" in dict(df.dtypes).values() for df in levels)
    assert levels[0].count() == 10


def test_large_disjoint_cliques_form_separate_communities(spark):
    clique_edges = [
        edge
        for start in range(0, 400, 40)
        for edge in combinations(range(start, start + 40), 2)
    ]
    communities_df = modularity_communities(flows(spark, clique_edges))
    assert sorted(as_tuples(communities_df)) == [
        (address(node), 39, address(node // 40 * 40), 40) for node in range(400)
    ]


def test_sample_communities_have_high_modularity(spark, samples):
    data_dir = str(samples / "sf0.01")
    edges = {
        frozenset(row[1:3])
        for row in as_tuples(run_expected_sql("counterparty_flows", data_dir))
    }
    rows = plans.address_communities(spark, data_dir).collect()
    membership = {row.address: row.community for row in rows}
    assert {row.address: row.degree for row in rows} == Counter(
        node for edge in edges for node in edge
    )
    assert {row.community: row.community_size for row in rows} == Counter(
        membership.values()
    )
    assert all(
        membership[label] == label <= member for member, label in membership.items()
    )

    n_internal_edges = sum(
        len({membership[node] for node in edge}) == 1 for edge in edges
    )
    volumes = Counter(membership[node] for edge in edges for node in edge)
    assert (
        n_internal_edges / len(edges)
        - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
        > 0.4
    )


@pytest.mark.parametrize(
    "algorithm", [connected_components, k_core, page_rank, modularity_communities]
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert as_tuples(algorithm(flows(spark, []))) == []
