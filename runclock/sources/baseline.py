"""Baseline timings of the profiled programs on other platforms, usually entered manually."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.expressions import is_finite
from runclock.sources.tables import SCHEMAS, create_literal_table

# Seconds by node count and bucket.
Timings = Mapping[int | str, Mapping[str, float | None]]


def baseline_from_mapping(
    spark: SparkSession, platform: str, algo: str, timings: Timings
) -> DataFrame:
    """Build a baseline table from ``{nodes: {bucket: seconds}}``."""
    return baseline_from_config(spark, {platform: {algo: timings}})


def baseline_from_config(
    spark: SparkSession, config: Mapping[str, Mapping[str, Timings]]
) -> DataFrame:
    """Build a baseline table from ``{platform: {algo: {nodes: {bucket: seconds}}}}``."""
    rows = [
        (
            platform,
            algo,
            int(nodes),
            bucket,
            None if seconds is None else float(seconds),
        )
        for platform, timings_by_algo in config.items()
        for algo, timings in timings_by_algo.items()
        for nodes, seconds_by_bucket in timings.items()
        for bucket, seconds in seconds_by_bucket.items()
    ]
    return create_literal_table(spark, rows, SCHEMAS["baseline"])


def filter_valid_timings(baseline: DataFrame) -> DataFrame:
    """Return the baseline rows with finite seconds, including zero and negative values."""
    return baseline.filter(is_finite("seconds"))


def filter_invalid_timings(baseline: DataFrame) -> DataFrame:
    """Return the baseline rows with null, NaN or infinite seconds, which all reports ignore."""
    return baseline.filter(f"NOT {is_finite('seconds')}")
