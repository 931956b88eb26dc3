import random
from collections import defaultdict

import numpy as np
import pytest

from lexloom.operators import components, paths
from lexloom.operators.components import connected_components
from lexloom.operators.cycles import strongly_connected_components
from lexloom.operators.paths import distances_to_goals
from lexloom.queries.relations import (
    expired_basis_impact,
    latest_replacement,
    law_authority_rank,
    replacement_cycles,
)
from lexloom.session import checkpoint, map_concurrently, materialize
from tests.made_up import law, make_relation_row
from tests.support import collect_dicts, create_df, tuples, write_tables

EDGE_SCHEMA = "source bigint, target bigint"


def random_edges(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def compute_hop_distances(start, neighbours):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture
def passes(monkeypatch):
    """Return a list that captures the DataFrame produced by each iteration of a graph algorithm."""
    captured = []
    monkeypatch.setattr(
        components,
        "checkpoint",
        lambda df: captured.append(result_df := checkpoint(df)) or result_df,
    )
    monkeypatch.setattr(
        paths,
        "materialize",
        lambda df: captured.append(result_df := materialize(df)) or result_df,
    )
    return captured


def test_connected_components_of_chains_stars_and_cycles_across_partitions(
    spark, scattered, passes
):
    chain = [(node, node + 1) for node in range(1000, 4000)]
    star = [(5000, leaf) for leaf in range(5000, 7000)]
    edges = chain + star + random_edges(600, 400, seed=1)
    neighbours = defaultdict(set)
    actual = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)

    labels = tuples(connected_components(create_df(spark, EDGE_SCHEMA, edges)))
    for node, component in labels:
        actual[component].add(node)
    assert [node for node, _ in labels] == sorted(neighbours)
    assert all(
        members == set(compute_hop_distances(component, neighbours))
        for component, members in actual.items()
    )
    assert 1 < len(passes) <= 16


@pytest.mark.parametrize("nearest_only", [False, True])
def test_distances_match_breadth_first_search(spark, passes, nearest_only):
    chain = [(node + 1, node) for node in range(1000, 1200)]
    cycle_without_exit = [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2000)]
    edges = chain + cycle_without_exit + random_edges(150, 240, seed=2)
    goals = {*range(12), 1000}
    predecessors = defaultdict(set)
    distances = defaultdict(list)
    for source, target in edges:
        if source not in goals:
            predecessors[target].add(source)
    for goal in goals:
        for source, hops in compute_hop_distances(goal, predecessors).items():
            distances[source] += [(hops, goal)] if hops else []
    limit = slice(1 if nearest_only else None)
    expected = sorted(
        (source, goal, hops)
        for source, pairs in distances.items()
        for hops, goal in sorted(pairs)[limit]
    )

    goals_df = create_df(spark, "node bigint", [(goal,) for goal in goals])
    assert (
        tuples(
            distances_to_goals(
                create_df(spark, EDGE_SCHEMA, edges), goals_df, nearest_only
            )
        )
        == expected
    )
    assert len(passes) <= 16


def test_plan_size_estimate_stays_small_over_thirty_iterations(spark, tmp_path, passes):
    edges = [
        (node, node + step)
        for node in range(60)
        for step in (1, 2)
        if node + step <= 60
    ]
    relations = [
        (source, kind, target)
        for source, target in edges
        for kind in ("Bị thay thế", "Căn cứ")
    ]
    input_dir = write_tables(
        tmp_path,
        law_relations=[
            make_relation_row(n, str(source), kind, str(target))
            for n, (source, kind, target) in enumerate(relations)
        ],
        law_records=[
            law(n, str(n), validity_status="Còn hiệu lực" if n < 60 else "Hết hiệu lực")
            for n in range(61)
        ],
    )
    queries = [latest_replacement, expired_basis_impact]
    replaced, impacted = map_concurrently(
        spark, lambda query: tuples(query(spark, input_dir)), queries
    )
    hops = compute_hop_distances(
        60,
        {
            node: {source for source, target in edges if target == node}
            for node in range(61)
        },
    )
    assert replaced == sorted((str(node), "60", hops[node]) for node in range(60))
    assert impacted == sorted((str(node), hops[node], "60") for node in range(60))
    assert len(passes) >= 2 * 30
    assert (
        max(
            int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
            for df in passes
        )
        < 100_000
    )


@pytest.mark.parametrize("edges_per_task", [1000, 60])
def test_strongly_connected_components_match_mutual_reachability_for_any_task_size(
    spark, edges_per_task
):
    cycle = [(100 + node, 100 + (node + 1) % 70) for node in range(70)]
    edges = {*cycle, (100, 0), (200, 201), (201, 200), *random_edges(60, 85, seed=4)}
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {
        node: compute_hop_distances(node, successors) for edge in edges for node in edge
    }
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = sorted(
        (node, min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    )
    assert (
        tuples(
            strongly_connected_components(
                create_df(spark, EDGE_SCHEMA, edges), edges_per_task
            )
        )
        == expected
    )


def test_replacement_cycles_merges_overlapping_cycles_and_excludes_acyclic_nodes(
    spark, tmp_path
):
    replacements = [
        (9, 10),
        (10, 9),
        (9, 3),
        (3, 4),
        (3, 4),
        (5, 9),
        (4, 6),
        (7, 7),
        (6, "-"),
    ]
    rows = [
        make_relation_row(n, str(newer), "Thay thế", str(older))
        for n, (newer, older) in enumerate(replacements)
    ]
    rows += [
        make_relation_row(20, "9", " BỊ thay thế", "4"),
        make_relation_row(21, "6", "Sửa đổi", "5"),
    ]
    assert tuples(
        replacement_cycles(spark, write_tables(tmp_path, law_relations=rows))
    ) == [
        ("10", "10", 4, ["9"]),
        ("3", "10", 4, ["4"]),
        ("4", "10", 4, ["9"]),
        ("9", "10", 4, ["10", "3"]),
    ]


def test_authority_matches_exact_pagerank_solution(spark, tmp_path):
    # A hub that links into a cycle is the slowest case to converge.
    edges = (
        random_edges(40, 70, seed=3)
        + [(node, 50) for node in range(20)]
        + [(50, 51), (51, 50), (51, 52)]
    )
    rows = [
        make_relation_row(n, str(source), " CĂN CỨ", str(target))
        for n, (source, target) in enumerate(edges * 2)
    ]
    ignored = [
        make_relation_row(-1, "1", "Thay thế", "99"),
        make_relation_row(-2, "1", "Dẫn chiếu", "-"),
        make_relation_row(-3, None, None, "2"),
    ]
    links = {edge for edge in edges if edge[0] != edge[1]}
    nodes = sorted({node for link in links for node in link})
    adjacency = np.array(
        [[(source, target) in links for source in nodes] for target in nodes]
    )
    transition_matrix = np.where(
        adjacency.any(axis=0),
        adjacency / np.maximum(adjacency.sum(axis=0), 1),
        1 / len(nodes),
    )
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    ranks = collect_dicts(
        law_authority_rank(spark, write_tables(tmp_path, law_relations=rows + ignored))
    )
    ranks.sort(key=lambda row: int(row["item_id"]))
    assert [row["authority"] for row in ranks] == pytest.approx(expected, rel=1e-3)
    assert [(row["in_links"], row["out_links"]) for row in ranks] == list(
        zip(adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
