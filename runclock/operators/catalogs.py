"""Catalog the accumulables and time metrics that tasks report, including those not in a schema."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runclock.functions.buckets import sql_in_list
from runclock.functions.event_kinds import LOG_START, TASK_END, EventKind, Field
from runclock.functions.expressions import (
    decimal_string_or_null,
    with_sql_columns,
    with_sql_columns_once,
    is_finite,
    named,
)
from runclock.functions.json_times import METRICS_DDL, TIME_MARKER, extract_time_metrics
from runclock.keys import RUN_KEY, TASK_KEY
from runclock.operators.decode import decode_events, deduplicate_events
from runclock.profile import Profile
from runclock.sources.scratch import materialize

UNKNOWN_VERSION = "unknown"

# The time metrics that Spark itself logs for a task, by their path in the event.
_STANDARD_METRIC_PATHS = (
    "Task Info/Launch Time",
    "Task Info/Getting Result Time",
    "Task Info/Finish Time",
    "Task Metrics/Executor Deserialize Time",
    "Task Metrics/Executor Deserialize CPU Time",
    "Task Metrics/Executor Run Time",
    "Task Metrics/Executor CPU Time",
    "Task Metrics/JVM GC Time",
    "Task Metrics/Result Serialization Time",
    "Task Metrics/Shuffle Read Metrics/Fetch Wait Time",
    "Task Metrics/Shuffle Write Metrics/Shuffle Write Time",
    "Task Executor Metrics/MinorGCTime",
    "Task Executor Metrics/MajorGCTime",
    "Task Executor Metrics/ConcurrentGCTime",
    "Task Executor Metrics/TotalGCTime",
)
_STANDARD_METRIC_PLACEHOLDERS = ", ".join(
    f"{{{index}}}" for index in range(len(_STANDARD_METRIC_PATHS))
)
_TIMED_TASK_END = replace(
    TASK_END,
    fields={
        **{name: TASK_END.fields[name] for name in (*TASK_END.required, "failed")},
        "usual": Field(
            "bigint",
            *_STANDARD_METRIC_PATHS,
            value=f"array({_STANDARD_METRIC_PLACEHOLDERS})",
        ),
    },
)


def _extract_metric_rows(lines: DataFrame, *other_kinds: EventKind) -> DataFrame:
    """Return one row per time metric of each non-failed task, and per event of ``other_kinds``.

    Standard metrics are parsed with a schema. A line is fully searched only if it has additional
    keys containing 'Time', or an escape sequence that could hide one. Raw text is never shuffled.
    """
    kinds = [_TIMED_TASK_END, *other_kinds]
    time_key_count_sql = rf"""regexp_count(line, r'{TIME_MARKER}[^"]*"\s*:')"""
    needs_full_parse_sql = (
        rf"contains(line, '\\') OR {time_key_count_sql} != size(array_compact(usual))"
    )
    events = with_sql_columns_once(
        decode_events(lines, kinds, keep=["line"]),
        unusual=f"IF(NOT failed AND ({needs_full_parse_sql}), line, NULL)",
    )
    parsed = events.withColumn("found", extract_time_metrics(col("unusual"))).drop(
        "line", "unusual"
    )
    metric_names = [path.rpartition("/")[2] for path in _STANDARD_METRIC_PATHS]
    standard_metrics_sql = f"arrays_zip(array{sql_in_list(_STANDARD_METRIC_PATHS)}, array{sql_in_list(metric_names)}, usual)"
    metrics_sql = f"IF(NOT failed, coalesce(found, CAST({standard_metrics_sql} AS {METRICS_DDL})), NULL)"
    rows = deduplicate_events(parsed, kinds).selectExpr(
        "*", f"inline_outer({metrics_sql})"
    )
    return rows.filter(f"raw_value IS NOT NULL OR kind != '{TASK_END.name}'")


def extract_task_time_metrics(lines: DataFrame) -> DataFrame:
    """Return one row per non-failed task and time metric in its event, in the logged unit."""
    return _extract_metric_rows(lines).select(
        *TASK_KEY, "key_path", "metric", "raw_value"
    )


def build_time_metric_catalog(lines: DataFrame) -> DataFrame:
    """List the time metrics each Spark version logs, with their value range and task coverage."""
    run_metrics = materialize(
        _extract_metric_rows(lines, LOG_START)
        .groupBy("run_id", "spark_version", "key_path")
        .agg(
            *named(
                tasks="count(*)", min_value="min(raw_value)", max_value="max(raw_value)"
            )
        ),
        "metrics",
    )
    versions = run_metrics.filter("spark_version IS NOT NULL").select(
        "run_id", "spark_version"
    )
    catalog = (
        run_metrics.filter("key_path IS NOT NULL")
        .drop("spark_version")
        .join(versions, RUN_KEY, "left")
        .fillna(UNKNOWN_VERSION, ["spark_version"])
        .groupBy("spark_version", "key_path")
        .agg(
            *named(
                runs="count(*)",
                tasks="sum(tasks)",
                min_value="min(min_value)",
                max_value="max(max_value)",
            )
        )
    )
    # Every task has a launch time, so a version's most common metric counts all of its tasks.
    return with_sql_columns(
        catalog, coverage="tasks / max(tasks) OVER (PARTITION BY spark_version)"
    )


def build_accumulable_catalog(profile: Profile) -> DataFrame:
    """Summarize the accumulables each algorithm's counted tasks report, to help choose a timer."""
    tasks = profile.counted_tasks.filter("algo IS NOT NULL")
    entries = tasks.selectExpr(
        "algo",
        "run_id",
        "timer_name",
        "accumulables.Name AS names",
        "posexplode(accumulables) AS (index, entry)",
    ).filter("entry.Name IS NOT NULL")
    value_sql = f"try_cast({decimal_string_or_null('entry.Update')} AS DOUBLE)"
    parsed_entries = with_sql_columns(
        entries,
        accum_name="entry.Name",
        tracked="entry.Name <=> timer_name",
        first_in_task="array_position(names, entry.Name) = index + 1",
        value=f"IF({is_finite(value_sql)}, {value_sql}, NULL)",
    )
    return parsed_entries.groupBy("algo", "accum_name").agg(
        *named(
            runs="count(DISTINCT run_id)",
            tasks="count_if(first_in_task)",
            entries="count(*)",
            numeric_entries="count(value)",
            total="sum(value)",
            largest="max(value)",
            tracked="bool_or(tracked)",
        )
    )
