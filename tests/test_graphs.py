"""Test the graph jobs against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterline.operators.graphs import connected_components, page_rank
from meterline.reports.mobility import cell_communities, cell_importance
from meterline.sources.schemas import LONG, TEXT, schema
from meterline.sources.tables import create_local_df
from tests.comparison import collect_sorted, sql_rows
from tests.sessions import plans_run

EDGES_SCHEMA = schema(source=TEXT, target=TEXT, weight=LONG)
MOVES_SQL = "SELECT from_cell, to_cell, count(*) FROM moves GROUP BY from_cell, to_cell"


@pytest.fixture(params=["generated", "awkward"])
def raw(request, data, awkward):
    return awkward if request.param == "awkward" else str(data / "sf0.01")


def reference_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0], strict=True)
    )


def reference_label_propagation(edges):
    adjacency = defaultdict(Counter)
    for source, target, weight in edges:
        adjacency[source][target] += weight
        adjacency[target][source] += weight
    labels = {cell: cell for cell in adjacency}
    for _ in range(10):
        votes_by_cell = {
            cell: Counter({labels[cell]: max(neighbours.values())})
            for cell, neighbours in adjacency.items()
        }
        for cell, neighbours in adjacency.items():
            for neighbour, weight in neighbours.items():
                votes_by_cell[cell][labels[neighbour]] += weight
        labels = {
            cell: min((-count, label) for label, count in votes.items())[1]
            for cell, votes in votes_by_cell.items()
        }
    return labels


def test_cell_importance_matches_reference_pagerank(spark, raw):
    edges = sql_rows(raw, MOVES_SQL)
    actual = collect_sorted(cell_importance(spark, raw))
    assert {cell: score for cell, score, _ in actual} == pytest.approx(
        reference_pagerank(edges), rel=1e-8
    )
    assert all(
        arrivals == sum(edge[2] for edge in edges if edge[1] == cell)
        for cell, _, arrivals in actual
    )


def test_page_rank_with_dangling_nodes_shuffles_one_aggregation_per_iteration(spark):
    edges = [
        ("a", "b", 9),
        ("b", "a", 9),
        ("b", "y", 1),
        ("x", "y", 9),
        ("y", "x", 9),
        ("x", "a", 1),
        ("y", "z", 5),
    ]
    with plans_run(spark) as plans:
        ranks_df = page_rank(create_local_df(spark, edges, EDGES_SCHEMA))
    assert dict(collect_sorted(ranks_df)) == pytest.approx(
        reference_pagerank(edges), rel=1e-8
    )

    iteration_plans = "".join(plan for plan in plans if "InMemoryTableScan" in plan)
    assert set(
        re.findall(
            r"hashpartitioning\((\w+)#\d+, \d+\), ENSURE_REQUIREMENTS", iteration_plans
        )
    ) <= {"target", "source"}
    assert not re.search(
        r"Exchange\nInput \[\d+\]: \[.*share.*\nArguments: .*ENSURE_REQUIREMENTS",
        iteration_plans,
    )
    assert iteration_plans and not re.search(
        "BroadcastExchange|Pandas|Python", iteration_plans
    )


def test_cell_communities_match_reference_label_propagation(large, raw):
    labels = reference_label_propagation(sql_rows(raw, MOVES_SQL))
    sizes = Counter(labels.values())
    assert collect_sorted(cell_communities(large, raw)) == sorted(
        (cell, label, sizes[label]) for cell, label in labels.items()
    )


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path_nodes = random.Random(1).sample([f"c{i:03}" for i in range(200)], 200)
    spokes = [f"s{i:03}" for i in range(100)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((spoke, "the hub") for spoke in spokes),
        ("alone", "alone"),
    ]
    components_df = connected_components(
        create_local_df(spark, [(*edge, 1) for edge in edges], EDGES_SCHEMA)
    )
    expected = dict.fromkeys(path_nodes, "c000") | dict.fromkeys(
        [*spokes, "the hub"], "s000"
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
