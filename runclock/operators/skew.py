"""Window functions and joins for skewed groups that may be too large for one task.

A single run, stage, executor or algorithm can hold a large share of all rows, and a standard window
sorts each group in one task. ``with_window_columns`` gives the same results without doing so:

1. A few rows are sampled by hash as *split points*. Groups get them in proportion to their size, so
   small groups get none. Split points affect only how work is distributed, never the result.
2. The split points range-partition each large group into *blocks*, and the window runs per block.
3. Each block is also aggregated to one summary row. A window over the summaries computes each
   block's carry from the other blocks, which is then merged into the per-block values.

The number of split points is capped, so the split point and carry tables are safe to broadcast and
the input rows are shuffled only once. Without large groups, this falls back to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from runclock.functions.expressions import with_sql_columns, named
from runclock.session import get_shuffle_partitions
from runclock.sources.scratch import materialize

BLOCK_ROWS_SETTING = "spark.runclock.blockRows"
DEFAULT_BLOCK_ROWS = 20_000
SPLIT_POINTS_PER_PARTITION = 32
MAX_SPLIT_POINTS = 65_535
# A small group can get one or two split points by chance; more indicate a large group.
MIN_GROUP_SPLIT_POINTS = 3
# Maximum size, in blocks, of a group that may be collected into arrays in a single row.
MAX_BLOCKS_PER_ARRAY = 5
# A table fits in one task if its size is at most this many bytes times blockRows (6 MB by default).
_SMALL_TABLE_BYTES = 300

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated block by block, defined by four SQL templates.

    Attributes:
        within: the value within one block, computed over ``{window}``.
        summary: the aggregate that summarizes a block.
        across: the carry from other blocks, computed from their ``{summary}`` over ``{window}``.
        merge: the final value, combining ``{within}`` and ``{across}``; the latter may be null.
    """

    within: str
    summary: str
    across: str
    merge: str


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return WindowFunction(
        within="bigint(row_number() OVER ({window}))",
        summary="count(*)",
        across=f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        merge="{within} + coalesce({across}, 0)",
    )


def group_size() -> WindowFunction:
    """Return the number of rows in the group."""
    return WindowFunction(
        within=f"count(*) OVER ({{window}} {_UNBOUNDED_FRAME})",
        summary="count(*)",
        across=f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        merge="coalesce({across}, {within})",
    )


def running_sum(expr: str) -> WindowFunction:
    """Return the cumulative sum of ``expr`` through the current row. ``expr`` must be non-null."""
    return WindowFunction(
        within=f"sum({expr}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        summary=f"sum({expr})",
        across=f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        merge="{within} + coalesce({across}, 0)",
    )


def preceding_max(expr: str) -> WindowFunction:
    """Return the maximum of ``expr`` over the preceding rows, or null for the first row."""
    return WindowFunction(
        within=f"max({expr}) OVER ({{window}} {_PRECEDING_FRAME})",
        summary=f"max({expr})",
        across=f"max({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        merge="greatest({within}, {across})",
    )


def lag(expr: str) -> WindowFunction:
    """Return the previous row's value, or null for the first row. ``expr`` must be non-null."""
    return WindowFunction(
        within=f"lag({expr}) OVER ({{window}})",
        summary=f"max_by({expr}, _key)",
        across="lag({summary}) OVER ({window})",
        merge="coalesce({within}, {across})",
    )


def lead(expr: str) -> WindowFunction:
    """Return the next row's value, or null for the last row. ``expr`` must be non-null."""
    return WindowFunction(
        within=f"lead({expr}) OVER ({{window}})",
        summary=f"min_by({expr}, _key)",
        across="lead({summary}) OVER ({window})",
        merge="coalesce({within}, {across})",
    )


def with_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    draw_by: Sequence[str] = (),
    **functions: WindowFunction,
) -> DataFrame:
    """Add window function columns, partitioned by ``by`` and sorted by ``order`` ascending.

    ``by`` must name non-null columns, and the SQL expressions in ``order`` must together be unique
    within a group. The keys of ``df`` are scanned eagerly to detect large groups, and those groups
    are scanned again later, so ``df`` must be deterministic and should be cheap to read. If ``df``
    comes from an unpivot, ``draw_by`` can name the source rows' key as the sampling key, so that
    sampling filters out almost all rows before the unpivot.
    """
    by = list(by)
    if _fits_one_task(df):
        return _apply_window_functions(df, by, order, functions)
    keyed_df = with_sql_columns(df, _key=f"struct({', '.join(order)})")
    split_points = _sample_split_points(keyed_df, by, draw_by or [*by, "_key"])
    if split_points.num_rows == 0:
        return _apply_window_functions(df, by, order, functions)

    max_group_splits = max(len(group_splits) for group_splits in split_points["_cuts"])
    large_groups = broadcast(df.sparkSession.createDataFrame(split_points))
    block_summaries = (
        _with_block(keyed_df.join(large_groups, by), max_group_splits)
        .groupBy(*by, "_block")
        .agg(*named(**{name: function.summary for name, function in functions.items()}))
    )
    cross_block_window = f"PARTITION BY {', '.join(by)} ORDER BY _block"
    carry_exprs = {
        f"_across_{name}": function.across.format(
            summary=name, window=cross_block_window
        )
        for name, function in functions.items()
    }
    block_carries = broadcast(
        block_summaries.select(*by, "_block", *named(**carry_exprs))
    )

    df_with_blocks = _with_block(
        keyed_df.join(large_groups, by, "left"), max_group_splits
    ).drop("_key")
    joined_df = _apply_window_functions(
        df_with_blocks, [*by, "_block"], order, functions
    ).join(block_carries, [*by, "_block"], "left")
    merge_exprs = {
        name: function.merge.format(within=name, across=f"_across_{name}")
        for name, function in functions.items()
    }
    return joined_df.select(*df.columns, *named(**merge_exprs))


def _build_window_spec(by: Sequence[str], order: Sequence[str]) -> str:
    # Run ids share long prefixes, so a leading hash makes sort comparisons cheaper.
    partition_sql = ", ".join(by)
    return f"PARTITION BY xxhash64({partition_sql}), {partition_sql} ORDER BY {', '.join(order)}"


def _apply_window_functions(
    df: DataFrame,
    by: list[str],
    order: Sequence[str],
    functions: dict[str, WindowFunction],
) -> DataFrame:
    window_spec = _build_window_spec(by, order)
    window_exprs = {
        name: function.within.format(window=window_spec)
        for name, function in functions.items()
    }
    return with_sql_columns(df, **window_exprs)


def _get_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _fits_one_task(df: DataFrame) -> bool:
    """Check whether ``df`` fits in one task using plan statistics, without running a job."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    return estimated_bytes <= _SMALL_TABLE_BYTES * _get_block_rows(df)


def _sample_split_points(
    keyed_df: DataFrame, by: list[str], draw_by: Sequence[str]
) -> pa.Table:
    """Sample sorted split points (``_cuts``) per large group, up to ``MAX_SPLIT_POINTS`` in total.

    Takes the rows with the smallest hashes, about one per ``block_rows`` rows, capped at the number
    needed to balance the load across shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    block_rows = _get_block_rows(keyed_df)
    return (
        keyed_df.selectExpr(*by, "_key", f"xxhash64({', '.join(draw_by)}) AS _draw")
        .filter(f"_draw <= {2**64 // block_rows - 2**63 - 1}")
        .orderBy("_draw")
        .limit(min(SPLIT_POINTS_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS))
        .groupBy(*by)
        .agg(*named(_cuts="sort_array(collect_list(_key))"))
        .filter(f"size(_cuts) >= {MIN_GROUP_SPLIT_POINTS}")
        .toArrow()
    )


def _with_block(df: DataFrame, max_group_splits: int) -> DataFrame:
    """Replace ``_cuts`` with ``_block``, the number of split points at or before ``_key``.

    The binary search is unrolled into projections. That keeps it in generated code, where the
    array is read in place from the broadcast table instead of being copied for every row.
    """
    offset_sql = "0"
    for step in (1 << bit for bit in reversed(range(max_group_splits.bit_length()))):
        advance_condition = f"get(_cuts, {offset_sql} + {step - 1}) <= _key"
        df = with_sql_columns(
            df, _block=f"{offset_sql} + IF({advance_condition}, {step}, 0)"
        )
        offset_sql = "_block"
    return df.drop("_cuts")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join with ``df`` should be a sort-merge join rather than a broadcast.

    Spark estimates a stored table's size from its compressed files. A table that grows with the
    logs but compresses well can look small, so every job that joins it would collect it on the driver.
    """
    return df.hint("merge")


def join_skewed_groups(
    df: DataFrame, groups_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-group table when a single join key may account for most rows.

    Adaptive query execution splits a skewed join only if the next operator does not depend on its
    partitioning, as an aggregation on the same keys would. Also joining on a hash of the keys
    removes that dependency, so a hot key is always split. It also speeds up the join's sort.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    joined_df = with_sql_columns(df, _hash=key_hash).join(
        with_sql_columns(groups_df, _hash=key_hash), ["_hash", *on], how
    )
    return joined_df.drop("_hash")


def dispatch_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``ordinary`` to groups small enough to collect into arrays, and ``large`` to the rest.

    Group sizes are computed eagerly. Both functions must return the same columns.
    """
    large_group_counts = (
        df.groupBy(*by)
        .count()
        .filter(f"count > {MAX_BLOCKS_PER_ARRAY * _get_block_rows(df)}")
    )
    collected_keys = (
        large_group_counts.select(*by).limit(MAX_SPLIT_POINTS + 1).toArrow()
    )
    if not collected_keys.num_rows:
        return ordinary(df)
    if collected_keys.num_rows <= MAX_SPLIT_POINTS:
        large_groups = broadcast(df.sparkSession.createDataFrame(collected_keys))
    else:
        large_groups = materialize(large_group_counts.select(*by), "oversized")
    return ordinary(join_skewed_groups(df, large_groups, by, "left_anti")).unionByName(
        large(join_skewed_groups(df, large_groups, by, "left_semi"))
    )


def limit_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group.

    Up to a threshold, Spark also applies the limit before the shuffle, which shrinks large groups.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_sql_columns(
            df, _place=f"row_number() OVER ({_build_window_spec(by, order)})"
        )
    else:
        ranked_df = with_window_columns(df, by, order, _place=row_number())
    return ranked_df.filter(f"_place <= {int(limit)}").drop("_place")
