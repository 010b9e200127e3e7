"""Critical path analysis over stage DAGs of arbitrary depth.

One join per DAG level would take thousands of shuffles for an iterative program. Instead, each
run's stages are partitioned into bounded blocks of consecutive ids, and each block is solved in a
single task. Runs that fit in one block need only that pass. Larger runs propagate boundary values
between blocks until convergence, which takes about one iteration per block that a path crosses,
regardless of the path's depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from runclock.functions.chains import DAG_METRICS, compute_block_dag_metrics
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY, STAGE_ID_KEY
from runclock.operators.skew import join_skewed_groups, row_number, with_window_columns
from runclock.session import get_shuffle_partitions
from runclock.sources.scratch import materialize

STAGES_PER_BLOCK = 50_000

_BLOCK_KEY = ["run_id", "block"]


def compute_critical_paths(
    stages: DataFrame, block_stages: int = STAGES_PER_BLOCK
) -> DataFrame:
    """Compute critical path metrics per run and stage id, aggregating all attempts.

    ``group_id`` is the smallest stage id in the stage's connected component. ``depth`` and
    ``reach_ms`` are the maximum stage count and duration over all paths to the stage. ``slack_ms``
    is the component's longest path minus the longest path through the stage, so 0 marks the
    critical path.
    """
    nodes = _build_stage_nodes(stages, block_stages)
    metrics = _solve_blocks(
        with_sql_columns(nodes, **dict.fromkeys(DAG_METRICS, "bigint(NULL)"))
    )
    multi_block_runs = metrics.filter("block = 1").select(*RUN_KEY).distinct()
    if not multi_block_runs.isEmpty():
        pending = materialize(
            nodes.join(multi_block_runs, RUN_KEY, "left_semi"), "nodes"
        )
        converged = _iterate_until_converged(
            pending, metrics.join(multi_block_runs, RUN_KEY, "left_semi")
        )
        metrics = metrics.join(multi_block_runs, RUN_KEY, "left_anti").unionByName(
            converged
        )
    longest_paths = metrics.groupBy("run_id", "group_id").agg(
        *named(longest_ms="max(reach_ms + tail_ms - duration_ms)")
    )
    return join_skewed_groups(metrics, longest_paths, ["run_id", "group_id"]).select(
        *STAGE_ID_KEY,
        "group_id",
        "duration_ms",
        *named(depth="int(depth)"),
        "reach_ms",
        *named(slack_ms="longest_ms - (reach_ms + tail_ms - duration_ms)"),
    )


def _build_stage_nodes(stages: DataFrame, block_stages: int) -> DataFrame:
    """Return one row per run and stage id, with its ``parent_ids`` and assigned ``block``."""
    nodes = stages.groupBy(*STAGE_ID_KEY).agg(
        *named(
            duration_ms="sum(duration_ms)",
            parent_ids="array_distinct(flatten(collect_set(parent_ids)))",
        )
    )
    numbered = with_window_columns(
        materialize(nodes, "stages"), RUN_KEY, ["stage_id"], position=row_number()
    )
    return with_sql_columns(
        numbered, block=f"(position - 1) div {int(block_stages)}"
    ).drop("position")


def _solve_blocks(nodes: DataFrame) -> DataFrame:
    node_struct_sql = (
        f"struct(stage_id, duration_ms, parent_ids, {', '.join(DAG_METRICS)})"
    )
    # Repartition explicitly to prevent coalescing: solving is expensive relative to the data size.
    repartitioned = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), *_BLOCK_KEY
    )
    blocks = repartitioned.groupBy(*_BLOCK_KEY).agg(
        *named(members=f"collect_list({node_struct_sql})")
    )
    return materialize(
        blocks.select(*_BLOCK_KEY, inline(compute_block_dag_metrics("members"))),
        "chains",
    )


def _get_cross_block_edges(nodes: DataFrame) -> DataFrame:
    """Return each cross-block dependency in both directions, as ``stage_id`` and ``other_id``."""
    parent_refs = nodes.selectExpr(
        *STAGE_ID_KEY, "block", "explode(parent_ids) AS parent_id"
    )
    parents = nodes.selectExpr(
        "run_id", "stage_id AS parent_id", "block AS parent_block"
    )
    edges = join_skewed_groups(parent_refs, parents, ["run_id", "parent_id"]).filter(
        "parent_block < block"
    )
    return edges.selectExpr(
        "run_id",
        "stack(2, stage_id, parent_id, parent_id, stage_id) AS (stage_id, other_id)",
    )


def _iterate_until_converged(nodes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Recompute the blocks with metrics propagated from their neighbours until no value changes."""
    edges = materialize(_get_cross_block_edges(nodes), "crossings")
    agg_exprs = named(
        group_id="min(group_id)",
        depth="max(IF(other_id < stage_id, depth, NULL))",
        reach_ms="max(IF(other_id < stage_id, reach_ms, NULL))",
        tail_ms="max(IF(other_id > stage_id, tail_ms, NULL))",
    )
    while True:
        neighbours = metrics.withColumnRenamed("stage_id", "other_id")
        messages = join_skewed_groups(
            edges, neighbours, ["run_id", "other_id"]
        ).groupBy(*STAGE_ID_KEY)
        previous = metrics
        metrics = _solve_blocks(
            nodes.join(messages.agg(*agg_exprs), STAGE_ID_KEY, "left")
        )
        if metrics.join(previous, [*STAGE_ID_KEY, *DAG_METRICS], "left_anti").isEmpty():
            return metrics
