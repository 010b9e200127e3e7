"""Check that sampled and sketch-based reports stay within their error bounds of exact results."""

import numpy as np
import pandas as pd
import pytest

from runclock import Profile, breakdown_by_mode
from runclock.keys import STAGE_ATTEMPT_KEY, STAGE_BUCKET_KEY, TASK_KEY
from runclock.operators.breakdown import compute_sampled_breakdown
from runclock.plans import breakdowns, diagnostics, stages
from runclock.sources.tables import read_table
from tests.compare import run_reference_sql


@pytest.fixture(scope="module", params=["sample_tables", "messy_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _is_within_rank_tolerance(
    values: pd.Series, estimate: int, target_rank: float
) -> bool:
    """Return whether ``estimate`` occurs in ``values`` within 1% plus one rank of ``target_rank``."""
    ranks = np.flatnonzero(np.sort(values.to_numpy()) == estimate) + 1
    return bool((abs(ranks - target_rank) <= 0.01 * len(values) + 1).any())


def _with_day(tasks: pd.DataFrame) -> pd.DataFrame:
    return tasks.assign(
        day=pd.to_datetime(tasks["finish_ms"], unit="ms").dt.normalize()
    )


def test_approx_quartiles_are_within_rank_tolerance(splitting_spark, folder):
    values_by_bucket = dict(
        iter(run_reference_sql(folder, "task_buckets").groupby(STAGE_BUCKET_KEY)["ns"])
    )
    rows = stages.approx_box_stats(splitting_spark, folder).collect()
    assert len(rows) == len(values_by_bucket)
    for row in rows:
        values = values_by_bucket[row[:4]]
        assert (row.tasks, row.min_ns, row.max_ns) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert all(
            _is_within_rank_tolerance(values, row[6 + q], q / 4 * len(values))
            for q in (1, 2, 3)
        )


def test_approx_median_task_exists_and_is_within_rank_tolerance(spark, folder):
    tasks = run_reference_sql(folder, "task_delays")
    median_tasks = stages.approx_median_task(spark, folder).toPandas()
    times = dict(iter(tasks.groupby(STAGE_ATTEMPT_KEY)["time_to_finish_ms"]))
    assert len(median_tasks) == len(median_tasks.merge(tasks)) == len(times)
    for row in median_tasks.itertuples(index=False):
        assert row.tasks == len(times[row[:3]])
        assert _is_within_rank_tolerance(
            times[row[:3]], row.time_to_finish_ms, row.tasks // 2 + 1
        )


def test_random_task_per_stage_samples_existing_tasks_without_rank_bias(
    spark, sample_tables
):
    tasks = run_reference_sql(sample_tables, "task_delays")
    sampled = stages.random_task_per_stage(spark, sample_tables).toPandas()
    assert (
        len(sampled)
        == len(sampled.merge(tasks))
        == tasks.groupby(STAGE_ATTEMPT_KEY).ngroups
    )
    for sort_cols in (["task_id"], ["time_to_finish_ms", "task_id"]):
        ranked = tasks.assign(
            place=tasks.sort_values(sort_cols).groupby(STAGE_ATTEMPT_KEY).cumcount()
        )
        large_stage_samples = sampled[sampled["tasks"] >= 4].merge(ranked, on=TASK_KEY)
        assert (
            0.45
            < (large_stage_samples["place"] / (large_stage_samples["tasks"] - 1)).mean()
            < 0.55
        )


def test_sampling_depends_only_on_seed(splitting_spark, messy_tables, messy_profile):
    def collect_samples(profile: Profile, seed: int) -> tuple[list, list]:
        random_rows = breakdown_by_mode(profile, ["random"], seed=seed).collect()
        return sorted(random_rows), sorted(
            compute_sampled_breakdown(profile, 2, seed).collect()
        )

    lines = read_table(splitting_spark, messy_tables, "log_lines")
    reordered = Profile.from_lines(
        lines.union(lines).repartition(5), messy_profile.settings
    )
    baseline = collect_samples(messy_profile, 7)
    reseeded = collect_samples(messy_profile, 8)
    assert collect_samples(reordered, 7) == baseline
    assert baseline[0] != reseeded[0] and baseline[1] != reseeded[1]


def test_sampled_breakdown_is_within_three_standard_errors(spark, folder):
    counts = run_reference_sql(folder, "task_counts")
    values = (
        run_reference_sql(folder, "folded_task_buckets")
        .eval("s = ns / 1e9")
        .eval("squares = s * s")
    )
    sums = (
        values.groupby(STAGE_BUCKET_KEY, as_index=False)[["s", "squares"]]
        .sum()
        .merge(counts)
    )
    variances = sums.query("tasks > 20").eval(
        "variance = (1 / 20 - 1 / tasks) * (squares - s * s / tasks) / (tasks - 1)"
    )
    key = ["run_id", "bucket"]
    exact = (
        run_reference_sql(folder, "runtime_breakdown")
        .set_index(key)["seconds"]
        .sort_index()
    )
    sampled = (
        breakdowns.sampled_breakdown(spark, folder)
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    assert sampled.index.equals(exact.index)
    total_variance = (
        variances.groupby(key)["variance"].sum().reindex(exact.index, fill_value=0)
    )
    std_error = np.sqrt(total_variance.clip(lower=0))
    within_bounds = (sampled["seconds"] - exact).abs() <= 3 * std_error + 1e-6
    assert (
        within_bounds[std_error == 0].all()
        and within_bounds[std_error > 0].mean() >= 0.95
    )
    sample_sizes = counts["tasks"].clip(upper=20).groupby(counts["run_id"]).sum()
    assert all(
        size == sample_sizes.get(run_id, 0)
        for (run_id, _), size in sampled["sampled_tasks"].items()
    )


def test_weekly_percentiles_from_daily_sketches(spark, folder):
    registry = run_reference_sql(folder, "scan_runs")[["run_id", "algo"]].dropna()
    tasks = _with_day(run_reference_sql(folder, "counted_tasks")).merge(registry)
    week_start = (
        tasks["day"] - pd.to_timedelta(tasks["day"].dt.weekday, unit="D")
    ).dt.date
    weekly_tasks = dict(iter(tasks.groupby(["algo", week_start])))
    rows = diagnostics.weekly_delay_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(weekly_tasks)
    for row in rows:
        values = weekly_tasks[row.algo, row.week_start][f"{row.measure}_ms"]
        assert (row.tasks, row.max_ms) == (len(values), values.max())
        assert all(
            _is_within_rank_tolerance(values, row[f"p{p}_ms"], p / 100 * len(values))
            for p in (50, 90, 99)
        )


def test_distinct_counts_from_daily_sketches(spark, folder):
    tasks = _with_day(run_reference_sql(folder, "task_table"))
    rows = diagnostics.approx_fleet_activity(spark, folder).collect()
    assert len(rows) == 2 * tasks["day"].nunique()
    for row in rows:
        age_days = (pd.Timestamp(row.activity_day) - tasks["day"]).dt.days
        window_tasks = tasks[age_days.between(0, row.span_days - 1)]
        num_executors = window_tasks.groupby(["run_id", "executor_id"]).ngroups
        exact = (
            window_tasks["run_id"].nunique(),
            num_executors,
            window_tasks["host"].nunique(),
        )
        assert row.tasks == len(window_tasks)
        assert (row.runs, row.executors, row.hosts) == pytest.approx(exact, rel=0.03)
