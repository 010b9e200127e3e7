"""Compare Spark breakdowns with baseline timings of the same programs on other platforms.

``breakdown`` must include each run's ``algo`` and ``nodes``. A run is joined to every platform
that has a valid timing for the same algorithm and cluster size.
"""

from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, named, safe_divide
from runclock.keys import CLUSTER_SIZE_KEY
from runclock.sources.baseline import filter_valid_timings


def get_comparable_runs(runs: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the registered runs that have a matching baseline on at least one platform."""
    return runs.join(filter_valid_timings(baseline), CLUSTER_SIZE_KEY, "left_semi")


def _join_baseline_buckets(breakdown: DataFrame, timings: DataFrame) -> DataFrame:
    """Return one row per run, platform and Spark bucket, with ``baseline_s`` null if unmatched."""
    platforms = timings.select("platform", *CLUSTER_SIZE_KEY).distinct()
    return (
        breakdown.withColumnRenamed("seconds", "spark_s")
        .join(platforms, CLUSTER_SIZE_KEY)
        .join(timings, ["platform", *CLUSTER_SIZE_KEY, "bucket"], "left")
    )


def _get_baseline_timings(baseline: DataFrame) -> DataFrame:
    return filter_valid_timings(baseline).withColumnRenamed("seconds", "baseline_s")


def compare_to_baseline(
    breakdown: DataFrame, baseline: DataFrame, keep_baseline_only: bool = False
) -> DataFrame:
    """Return Spark and baseline seconds and their ``ratio`` per run, platform and bucket.

    ``position`` orders shared buckets first, then Spark-only buckets, then baseline-only buckets
    if ``keep_baseline_only`` is set. Each group is sorted by code point.
    """
    timings = _get_baseline_timings(baseline)
    comparison = _join_baseline_buckets(breakdown, timings)
    if keep_baseline_only:
        expected = (
            breakdown.select("run_id", *CLUSTER_SIZE_KEY)
            .distinct()
            .join(timings, CLUSTER_SIZE_KEY)
        )
        baseline_only = expected.join(breakdown, ["run_id", "bucket"], "left_anti")
        comparison = comparison.unionByName(baseline_only, allowMissingColumns=True)
    window = "PARTITION BY run_id, platform ORDER BY spark_s IS NULL, baseline_s IS NULL, bucket"
    return comparison.select(
        "run_id",
        "platform",
        "bucket",
        *CLUSTER_SIZE_KEY,
        *named(position=f"row_number() OVER ({window})"),
        "spark_s",
        "baseline_s",
        *named(ratio=safe_divide("spark_s", "baseline_s")),
    )


def attribute_baseline_gap(breakdown: DataFrame, baseline: DataFrame) -> DataFrame:
    """Split the time difference per run and platform into shared, Spark-only and baseline-only parts."""
    timings = _get_baseline_timings(baseline)
    spark_totals = (
        _join_baseline_buckets(breakdown, timings)
        .groupBy("run_id", "platform", *CLUSTER_SIZE_KEY)
        .agg(
            *named(
                spark_s="sum(spark_s)",
                shared_gap_s="coalesce(sum(spark_s - baseline_s), 0)",
                spark_only_s="sum(IF(baseline_s IS NULL, spark_s, 0))",
                shared="collect_list(IF(baseline_s IS NULL, NULL, bucket))",
            )
        )
    )
    # Both collected arrays are bounded by the bucket count of one manually entered timing.
    baseline_entries = timings.groupBy("platform", *CLUSTER_SIZE_KEY).agg(
        *named(entries="sort_array(collect_list(struct(bucket, baseline_s)))")
    )
    totals = with_sql_columns(
        spark_totals.join(baseline_entries, ["platform", *CLUSTER_SIZE_KEY]),
        baseline_s="aggregate(entries, 0d, (total, entry) -> total + entry.baseline_s)",
        baseline_only_s="""aggregate(entries, 0d, (total, entry) ->
            total + IF(array_contains(shared, entry.bucket), 0, entry.baseline_s))""",
    )
    return totals.select(
        "run_id",
        "platform",
        "spark_s",
        "baseline_s",
        "shared_gap_s",
        "spark_only_s",
        "baseline_only_s",
        *named(slowdown=safe_divide("spark_s", "baseline_s")),
    )


def compute_bucket_overlap(breakdown: DataFrame, baseline: DataFrame) -> DataFrame:
    """Classify each bucket as shared, Spark-only or baseline-only, per platform and algorithm."""
    join_key = ["platform", "algo", "bucket"]
    baseline_buckets = (
        filter_valid_timings(baseline)
        .selectExpr(*join_key, "true AS in_baseline")
        .distinct()
    )
    spark_buckets = (
        breakdown.selectExpr("algo", "bucket", "true AS in_spark")
        .distinct()
        .join(baseline_buckets.select("platform", "algo").distinct(), "algo")
    )
    side_sql = """CASE WHEN in_spark AND in_baseline THEN 'shared'
                   WHEN in_spark THEN 'spark_only'
                   ELSE 'baseline_only' END"""
    return spark_buckets.join(baseline_buckets, join_key, "full").select(
        *join_key, *named(side=side_sql)
    )
