"""Publish the full set of reports for selected runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.event_kinds import (
    APPLICATION_KINDS,
    EXECUTOR_ADDED,
    LAST_EVENT,
    TIMER_FIELDS,
    TASK_AND_STAGE_KINDS,
)
from runclock.functions.expressions import named
from runclock.keys import RUN_KEY
from runclock.operators import breakdown, distributions, runs, timelines
from runclock.operators.skew import hint_shuffle_join
from runclock.operators.stages import with_registry
from runclock.plans.inputs import (
    Inputs,
    Source,
    open_profile,
    open_settings,
    open_table,
)
from runclock.profile import Profile
from runclock.sources.run_choice import Names, RunChoice, to_unique_list
from runclock.sources.scratch import new_scratch_path
from runclock.sources.tables import create_literal_table
from runclock.sources.versioned import MAX_VERSIONS, VersionedTable


def _compute_bucket_summary(profile: Profile) -> DataFrame:
    return distributions.aggregate_run_statistics(
        distributions.compute_bucket_statistics(profile), profile.gaps
    )


# Report name -> (builder function, SQL expression for the seconds summed in the index).
REPORTS = {
    "run_summary": (runs.run_summary, "wall_s"),
    "runtime_breakdown": (breakdown.runtime_breakdown, "seconds"),
    "bucket_stats_summary": (_compute_bucket_summary, "max_s"),
    "bucket_box_stats": (distributions.box_statistics, "q3_s"),
    "driver_timeline": (
        lambda profile: timelines.driver_timeline(profile.gaps),
        "(to_ms - from_ms) / 1e3",
    ),
    "executor_timeline": (timelines.executor_timeline, "(end_ns - start_ns) / 1e9"),
    "task_timeline": (timelines.task_timeline, "(end_ns - start_ns) / 1e9"),
}


class RunReports:
    """Versioned store of the ``REPORTS`` for all runs published to ``path``, one table each."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedTable(
            spark, str(path), RUN_KEY, parts=("runs", *REPORTS)
        )

    def publish(self, inputs: Inputs, selected_runs: DataFrame) -> None:
        """Atomically replace the rows of ``selected_runs`` (must be distinct) in all reports."""
        kinds = (*TASK_AND_STAGE_KINDS, *APPLICATION_KINDS, EXECUTOR_ADDED, LAST_EVENT)
        with self._store.loading() as version:
            selected_runs = self._store.write(version, "keys", selected_runs)
            input_filter = RunChoice.at_least(selected_runs)
            profile = open_profile(
                inputs.spark, inputs.narrowed(input_filter), kinds, TIMER_FIELDS
            )
            # If the selection was too large to broadcast, other runs were decoded too; drop them.
            output_filter = RunChoice(
                runs=(
                    hint_shuffle_join(selected_runs)
                    if input_filter.runs is None
                    else None
                )
            )
            logged_runs = profile.log.run_ids.selectExpr("run_id", "true AS has_log")
            flagged_runs = selected_runs.join(
                hint_shuffle_join(logged_runs), RUN_KEY, "left"
            ).fillna(False, ["has_log"])
            registry = hint_shuffle_join(profile.settings.runs)
            self._store.write(
                version, "runs", with_registry(flagged_runs, registry, "left")
            )
            for name, (build_report, _) in REPORTS.items():
                rows = output_filter(build_report(profile)).hint("rebalance", *RUN_KEY)
                self._store.write(version, name, rows.sortWithinPartitions(*RUN_KEY))
        self._store.compact(when_over=MAX_VERSIONS)

    def table(self, name: str) -> DataFrame:
        """Read one of the ``REPORTS``. Filtering on ``run_id`` skips other runs' Parquet pages."""
        if name not in REPORTS:
            raise ValueError(f"unknown report {name!r}; choose from {list(REPORTS)}")
        return self._store.read(name)

    def index(self) -> DataFrame:
        """Return the stored row count and total seconds for each published run and report."""
        published_runs = self._store.read("runs")
        report_metrics = [
            rows.selectExpr(
                "run_id",
                f"'{name}' AS report",
                f"{count}L AS rows",
                f"{total_expr} AS s",
            )
            for name, (_, seconds_expr) in REPORTS.items()
            for rows, count, total_expr in (
                (self.table(name), 1, seconds_expr),
                (published_runs, 0, "NULL"),
            )
        ]
        grouped = reduce(DataFrame.union, report_metrics).groupBy("run_id", "report")
        return (
            grouped.agg(*named(report_rows="sum(rows)", total_s="sum(s)"))
            .join(hint_shuffle_join(published_runs), RUN_KEY)
            .select(
                "run_id", "report", "algo", "nodes", "has_log", "report_rows", "total_s"
            )
        )


def publish_run_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_ids: Names = None,
    algos: Names = None,
) -> DataFrame:
    """Profile only the requested runs and publish seven reports for each.

    Runs are selected by ``run_ids`` or ``algos``, defaulting to those with a saved drill-down. No
    other lines are decoded. Republishing a run to ``output`` replaces its rows and leaves other
    runs unchanged. Returns the index of stored reports, one row per run and report.
    """
    inputs = Inputs.of(spark, source)
    registry = open_settings(spark, inputs).runs
    if run_ids is not None:
        requested_runs = create_literal_table(
            spark, [(run_id,) for run_id in to_unique_list(run_ids)], "run_id string"
        )
    else:
        requested_runs = (
            registry
            if algos is not None
            else open_table(spark, inputs, "task_selections")
        )
    selected_runs = RunChoice.named(registry, algos=algos)(
        requested_runs.select(*RUN_KEY).distinct()
    )
    reports = RunReports(spark, output or new_scratch_path(spark, "reports"))
    reports.publish(inputs, selected_runs)
    return reports.index()
