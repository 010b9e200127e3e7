"""Build stacked bar chart tables: bucket order, bar numbers and stacking offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runclock.functions import buckets
from runclock.functions.buckets import sql_in_list
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY
from runclock.operators.skew import row_number, with_window_columns
from runclock.operators.stages import with_registry
from runclock.sources.baseline import filter_valid_timings
from runclock.sources.scratch import materialize

# Default buckets at the bottom and top of a bar. A layout can override them.
DEFAULT_START_BUCKETS = (
    buckets.DRIVER,
    buckets.START_DELAY,
    buckets.DESERIALIZE,
    buckets.SCHEDULER_DELAY,
)
DEFAULT_END_BUCKETS = (buckets.END_WAIT,)


def count_runs_per_bucket(breakdown: DataFrame) -> DataFrame:
    """Count the ``runs`` whose breakdown contains each bucket, per algorithm."""
    return breakdown.groupBy("algo", "bucket").agg(*named(runs="count(*)"))


def order_buckets(
    bucket_names: DataFrame, layouts: DataFrame, by: Sequence[str] = ("algo",)
) -> DataFrame:
    """Add a 1-based chart ``position`` to the distinct bucket names in each ``by`` group.

    The order is the layout's start and middle sections, the unlisted buckets by code point, then
    its end section. If the layout sets ``only_buckets``, only those are kept, in that order.
    """
    leading_sql = f"""coalesce(only_buckets, concat(
        coalesce(start_buckets, array{sql_in_list(DEFAULT_START_BUCKETS)}), coalesce(middle_buckets, array())))
    """
    trailing_sql = f"coalesce(end_buckets, array{sql_in_list(DEFAULT_END_BUCKETS)})"
    indexed_buckets = with_sql_columns(
        bucket_names.join(layouts, "algo", "left"),
        _leading=f"nullif(array_position({leading_sql}, bucket), 0)",
        _trailing=f"array_position({trailing_sql}, bucket)",
    ).filter("only_buckets IS NULL OR _leading IS NOT NULL")
    window = (
        f"PARTITION BY {', '.join(by)} ORDER BY _leading NULLS LAST, _trailing, bucket"
    )
    return indexed_buckets.select(
        *bucket_names.columns, *named(position=f"row_number() OVER ({window})")
    )


def stack_segments(segments: DataFrame, bar_key: Sequence[str]) -> DataFrame:
    """Add each segment's ``bottom_s`` and ``top_s`` offsets, stacking in ``position`` order."""
    preceding_window = (
        f"PARTITION BY {', '.join(bar_key)} ORDER BY position "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = with_sql_columns(
        segments, bottom_s=f"coalesce(sum(seconds) OVER ({preceding_window}), 0)"
    )
    return with_sql_columns(offsets, top_s="bottom_s + seconds")


def build_scaling_chart(
    breakdown: DataFrame, runs: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Build one stacked bar per registered run, numbered by cluster size within its algorithm."""
    enriched_breakdown = materialize(with_registry(breakdown, runs), "breakdown")
    positions = order_buckets(
        count_runs_per_bucket(enriched_breakdown).drop("runs"), layouts
    )
    segments = enriched_breakdown.join(positions, ["algo", "bucket"])
    bars = with_window_columns(
        segments.select("run_id", "algo", "nodes").distinct(),
        by=["algo"],
        order=["nodes IS NULL", "nodes", "run_id"],
        bar=row_number(),
    )
    chart = stack_segments(segments, RUN_KEY).join(
        bars.select("run_id", "bar"), RUN_KEY
    )
    return chart.select(
        "run_id",
        "bucket",
        "algo",
        "nodes",
        "bar",
        "position",
        "seconds",
        "bottom_s",
        "top_s",
    )


def build_study_charts(
    variants: DataFrame, bars: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Build one chart per algorithm, mode and ``folded`` flag, with a stacked bar per run in ``bars``."""
    chart_key = ["algo", "mode", "folded"]
    segments = materialize(variants.join(bars, RUN_KEY), "breakdown")
    positions = order_buckets(
        segments.select(*chart_key, "bucket").distinct(), layouts, chart_key
    )
    return stack_segments(
        segments.join(positions, [*chart_key, "bucket"]), [*chart_key, "nodes"]
    ).select(
        *chart_key,
        "nodes",
        "bucket",
        "run_id",
        "bar",
        "position",
        "seconds",
        "bottom_s",
        "top_s",
    )


def build_baseline_chart(baseline: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build one stacked bar per platform, algorithm and cluster size from non-Spark timings."""
    chart_key = ["platform", "algo"]
    timings = filter_valid_timings(baseline)
    positions = order_buckets(
        timings.select(*chart_key, "bucket").distinct(), layouts, chart_key
    )
    segments = with_sql_columns(
        timings.join(positions, [*chart_key, "bucket"]),
        bar="bigint(dense_rank() OVER (PARTITION BY platform, algo ORDER BY nodes))",
    )
    return stack_segments(segments, [*chart_key, "nodes"]).select(
        *chart_key, "nodes", "bucket", "bar", "position", "seconds", "bottom_s", "top_s"
    )
