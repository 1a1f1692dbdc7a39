"""Test graph algorithms against brute force on pathological graphs."""

import random
from collections import defaultdict

import numpy as np
import pytest

from lendlake.definitions import build_definition_sql
from lendlake.graph import pagerank
from lendlake.graph.components import (
    connected_components,
    strongly_connected_components,
)
from lendlake.graph.indexing import Graph
from lendlake.graph.queries import wallet_influence
from lendlake.graph.reachability import find_earliest_arrivals
from lendlake.storage.scratch import IterationCheckpoints
from tests.build import address, at, make_df
from tests.compare import run_sql


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per checkpoint that an algorithm saves."""
    save_calls = []
    original_save = IterationCheckpoints.save
    monkeypatch.setattr(
        IterationCheckpoints,
        "save",
        lambda *args: save_calls.append(None) or original_save(*args),
    )
    return save_calls


def make_path_edges(nodes):
    return list(zip(nodes, nodes[1:]))


def compute_reachability(edges):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        seen, frontier = {start}, {start}
        while frontier := {dst for src in frontier for dst in successors[src]} - seen:
            seen |= frontier
        reachable[start] = seen
    return reachable


def groups(components_df):
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[component].add(node)
    return {frozenset(nodes) for nodes in members.values() if len(nodes) > 1}


@pytest.fixture(scope="module")
def tangle():
    """Return edges for a long cycle, a long path to another cycle, a hub and a sparse random graph."""
    rng = random.Random(3)
    nodes = rng.sample(range(10**6), 900)
    linked_cycles = make_path_edges(nodes[:400] + nodes[:1]) + make_path_edges(
        nodes[399:703] + nodes[700:701]
    )
    hub = [(nodes[703], spoke) for spoke in nodes[704:800]] + [(nodes[704], nodes[703])]
    return linked_cycles + hub + [tuple(rng.sample(nodes[800:], 2)) for _ in range(130)]


def test_connected_components_converge_in_few_iterations(spark, tangle, passes):
    components_df = connected_components(
        make_df(spark, "src bigint, dst bigint", tangle)
    )
    undirected_edges = tangle + [(dst, src) for src, dst in tangle]
    assert groups(components_df) == {
        frozenset(nodes) for nodes in compute_reachability(undirected_edges).values()
    }
    assert len(passes) < 20


def test_strongly_connected_components_match_mutual_reachability(spark, tangle, passes):
    components_df = strongly_connected_components(
        make_df(spark, "src bigint, dst bigint", tangle)
    )
    reachable = compute_reachability(tangle)
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    assert groups(components_df) == {nodes for nodes in expected if len(nodes) > 1}
    assert len(passes) < 100


def test_earliest_arrivals_respect_time_order_and_converge_quickly_on_long_path(
    spark, passes
):
    rng = random.Random(5)
    edges = [(node, node + 1, node) for node in range(1000, 2000)] + [
        (2000, 2001, 1999)
    ]
    # Transfers into and out of the hub all occur before the shares reach the wallets on the path.
    edges += [(node, 3000, 500) for node in range(1001, 2000)] + [(3000, 3001, 600)]
    edges += [(*rng.sample(range(60), 2), rng.randrange(12)) for _ in range(300)]
    start_times = {0: 3, 1: 9, 1000: 0}
    expected = dict(start_times)
    for src, dst, time in sorted(edges, key=lambda edge: edge[2]):
        if expected.get(src, time) < time:
            expected[dst] = min(time, expected.get(dst, time))

    arrivals_df = find_earliest_arrivals(
        make_df(spark, "src bigint, dst bigint, time int", edges),
        make_df(spark, "node bigint, reached_at int", start_times.items()),
    )
    assert dict(arrivals_df.collect()) == expected
    assert len(passes) < 20


@pytest.mark.parametrize("hub_edges", [4, 1000])
def test_pagerank_converges_quickly_regardless_of_hub_splitting(
    spark, monkeypatch, hub_edges
):
    edges = [(0, node) for node in range(1, 12)] + [
        (1, 0),
        (2, 3),
        (3, 2),
        *make_path_edges([4, 5, 6, 4]),
    ]
    transition_matrix = np.zeros((12, 12))
    for src, dst in edges:
        transition_matrix[dst, src] = 0.85 / sum(sender == src for sender, _ in edges)
    expected = np.linalg.solve(np.eye(12) - transition_matrix, np.ones(12))

    sweep_calls, original_sweep = [], pagerank._sweep
    monkeypatch.setattr(
        pagerank,
        "_sweep",
        lambda *args: sweep_calls.append(None) or original_sweep(*args),
    )
    edges_df = make_df(
        spark, "src bigint, dst bigint, weight int", [(*edge, 1) for edge in edges]
    )
    visits_df = pagerank.visits(
        Graph(spark.range(12).toDF("node"), edges_df), hub_edges=hub_edges
    )
    assert dict(visits_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-8
    )
    assert len(sweep_calls) <= 6


def test_wallet_influence_matches_stationary_distribution_per_blockchain(
    spark, world, tmp_path
):
    rng = random.Random(9)
    for chain in ("bnb", "base"):
        world.market(blockchain=chain)
        pairs = [
            (1, 2),
            (2, 1),
            (3, 1),
            *(rng.sample(range(20, 45), 2) for _ in range(50)),
        ]
        for sender, recipient in pairs + pairs[:20]:
            world.transfer(
                at(1), address(sender), address(recipient), 1, blockchain=chain
            )
    world.tables["token_transfers"] += world.tables["token_transfers"][:9]
    input_dir = world.write(tmp_path)

    actual = {
        (row.blockchain, row.user): row
        for row in wallet_influence(spark, input_dir).collect()
    }
    transfers = run_sql(build_definition_sql("wallet_transfers"), input_dir).to_pandas()
    for chain, chain_transfers in transfers.groupby("blockchain"):
        wallets = sorted({*chain_transfers.from_address, *chain_transfers.to_address})
        weights = np.zeros((len(wallets), len(wallets)))
        for sender, recipient in zip(
            chain_transfers.from_address, chain_transfers.to_address
        ):
            weights[wallets.index(recipient), wallets.index(sender)] += 1
        transitions = weights + (weights.sum(axis=0) == 0)
        coefficients = np.eye(len(wallets)) - 0.85 * transitions / transitions.sum(
            axis=0
        )
        expected_scores = np.linalg.solve(
            coefficients, np.full(len(wallets), 0.15 / len(wallets))
        )
        rows = [actual.pop((chain, wallet)) for wallet in wallets]
        assert [row.score for row in rows] == pytest.approx(expected_scores, rel=1e-8)
        assert [row.senders for row in rows] == list((weights > 0).sum(axis=1))
    assert not actual
