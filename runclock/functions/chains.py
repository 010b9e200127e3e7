"""Compute longest paths and connected components within a bounded block of a stage DAG.

A parent always has a smaller id than its child, so id order is a topological order and each block
needs only one forward and one backward pass. Each stage is initialized with the best values
propagated from its neighbours in other blocks.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per stage: the smallest stage id in its component, the maximum stage count and duration of paths
# ending at it, and the maximum duration of paths starting at it. Paths include the stage itself.
DAG_METRICS = ["group_id", "depth", "reach_ms", "tail_ms"]

_RESULT_FIELDS = ["stage_id", "duration_ms", *DAG_METRICS]
_RESULT_DDL = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _RESULT_FIELDS)}>>"
)
_RESULT_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _RESULT_FIELDS])
)


def _update_longest_path(
    stage: dict, metric: str, neighbours: list[dict], weight: int
) -> None:
    candidates = [
        node[metric] for node in (stage, *neighbours) if node[metric] is not None
    ]
    stage[metric] = max(candidates, default=0) + weight


def _compute_dag_metrics(stages: list[dict]) -> list[dict]:
    stages.sort(key=lambda stage: stage["stage_id"])
    visited: dict[int, dict] = {}
    union_find: dict[int, int] = {}

    def find_root(stage_id: int) -> int:
        while (next_id := union_find.get(stage_id, stage_id)) != stage_id:
            union_find[stage_id] = stage_id = union_find.get(next_id, next_id)
        return stage_id

    def union(left_id: int, right_id: int) -> None:
        min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
        union_find[max_root] = min_root

    for stage in stages:
        parents = [
            visited[parent_id]
            for parent_id in stage["parent_ids"]
            if parent_id in visited
        ]
        _update_longest_path(stage, "depth", parents, 1)
        _update_longest_path(stage, "reach_ms", parents, stage["duration_ms"])
        if stage["group_id"] is not None:
            union(stage["stage_id"], stage["group_id"])
        for parent in parents:
            union(stage["stage_id"], parent["stage_id"])
            parent["children"].append(stage)
        stage["children"] = []
        visited[stage["stage_id"]] = stage
    for stage in reversed(stages):
        _update_longest_path(
            stage, "tail_ms", stage.pop("children"), stage["duration_ms"]
        )
        stage["group_id"] = find_root(stage["stage_id"])
    return stages


def _compute_dag_metrics_batch(blocks: pa.Array) -> pa.Array:
    results = (
        pa.array([_compute_dag_metrics(block.as_py())], _RESULT_ARROW_TYPE)
        for block in blocks
    )
    return pa.chunked_array(results, _RESULT_ARROW_TYPE).combine_chunks()


def compute_block_dag_metrics(stages: Column | str) -> Column:
    """Compute ``DAG_METRICS`` for the ``stages`` in a block.

    Each stage has ``stage_id``, ``duration_ms`` and ``parent_ids``. On input, its ``DAG_METRICS``
    hold values propagated from other blocks: the minimum group id, the parents' maximum depth and
    reach, and the children's maximum tail. Each is null if there is no such neighbour.
    """
    return arrow_udf(_compute_dag_metrics_batch, _RESULT_DDL)(stages)
