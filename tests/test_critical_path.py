"""Test critical paths against brute-force path enumeration, within and across stage blocks."""

import random

import pytest

from runclock.operators.critical_path import STAGES_PER_BLOCK, compute_critical_paths
from runclock.sources.tables import create_literal_table

STAGES_SCHEMA = (
    "run_id string, stage_id bigint, duration_ms bigint, parent_ids array<bigint>"
)


def _random_attempts(rng: random.Random, run_id: str) -> list[tuple]:
    """Generate stage attempts with ID gaps, retries, negative durations and parents that never ran."""
    stage_ids = rng.sample(range(16), rng.choice([1, 6, 12]))
    parent_choices = [
        None,
        [],
        *(rng.choices(range(-1, 17), k=k) for k in (1, 2, 2, 3, 5, 8)),
    ]
    return [
        (run_id, stage_id, rng.choice([-30, 0, 10, 10, 70]), rng.choice(parent_choices))
        for stage_id in stage_ids + stage_ids[:2]
    ]


def _brute_force_critical_path(attempts: list[tuple]) -> list[tuple]:
    nodes = sorted({row[1] for row in attempts})
    duration = {
        node: sum(row[2] for row in attempts if row[1] == node) for node in nodes
    }
    edges = {
        (src, row[1])
        for row in attempts
        for src in row[3] or []
        if src in nodes and src < row[1]
    }
    paths, component = [], {node: node for node in nodes}
    for node in nodes:
        paths += [[*path, node] for path in paths if (path[-1], node) in edges] or [
            [node]
        ]
    for src, dst in list(edges) * len(nodes):
        component[src] = component[dst] = min(component[src], component[dst])
    full_paths = [path for path in paths if all(src != path[-1] for src, _ in edges)]

    def get_max_duration(candidate_paths) -> int:
        return max(sum(duration[node] for node in path) for path in candidate_paths)

    return [
        (
            attempts[0][0],
            node,
            component[node],
            duration[node],
            max(len(path) for path in paths if path[-1] == node),
            get_max_duration(path for path in paths if path[-1] == node),
            get_max_duration(
                path for path in full_paths if component[path[0]] == component[node]
            )
            - get_max_duration(path for path in full_paths if node in path),
        )
        for node in nodes
    ]


@pytest.mark.parametrize("block_stages", [STAGES_PER_BLOCK, 3])
def test_random_graphs_match_brute_force(spark, block_stages):
    rng = random.Random(5)
    runs = [_random_attempts(rng, f"run-{index}") for index in range(150)]
    stages = create_literal_table(
        spark, [row for run in runs for row in run], STAGES_SCHEMA
    )
    actual = sorted(
        tuple(row) for row in compute_critical_paths(stages, block_stages).collect()
    )
    assert actual == sorted(
        row for run in runs for row in _brute_force_critical_path(run)
    )


def test_deep_chain_spanning_multiple_blocks(spark):
    chain = spark.range(9_000).selectExpr(
        "'run' AS run_id",
        "id * 7 AS stage_id",
        "2L AS duration_ms",
        "array(id * 7 - 7) AS parent_ids",
    )
    actual = sorted(
        row[1:] for row in compute_critical_paths(chain, block_stages=4_000).collect()
    )
    assert actual == [
        (7 * index, 0, 2, index + 1, 2 * index + 2, 0) for index in range(9_000)
    ]


def test_fan_out_from_single_root_stage(spark):
    star_graph = spark.range(300).selectExpr(
        "'run' AS run_id",
        "id AS stage_id",
        "id AS duration_ms",
        "array(0L) AS parent_ids",
    )
    actual = sorted(
        row[1:] for row in compute_critical_paths(star_graph, block_stages=40).collect()
    )
    assert actual == [
        (0, 0, 0, 1, 0, 0),
        *((n, 0, n, 2, n, 299 - n) for n in range(1, 300)),
    ]
