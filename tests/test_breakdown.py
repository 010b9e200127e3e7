"""Test runtime breakdowns against the hand-computed golden run and general invariants."""

import pytest

from runclock import Profile, Settings, breakdown_by_mode, runtime_breakdown
from runclock.operators import distributions, validation
from runclock.operators.representatives import MODES
from runclock.operators.tasks import validate_task_timings
from runclock.plans import breakdowns, jobs
from tests import golden
from tests.compare import as_dict, get_physical_plan
from tests.logs import make_log_lines_df


def test_breakdown_by_mode_matches_golden_run(golden_profile):
    modes = ("mean", "min", "median", "max")
    rows = breakdown_by_mode(golden_profile, modes).collect()
    for mode in modes:
        seconds = {row.bucket: row.seconds for row in rows if row.mode == mode}
        assert seconds == pytest.approx(golden.get_expected_breakdown(mode))


def test_start_delay_distribution_matches_golden_run(golden_profile):
    box_stats_df = distributions.box_statistics(
        golden_profile, [1], ["Task Start Delay"], False
    )
    (box_stats,) = box_stats_df.collect()
    assert box_stats[4:] == pytest.approx((3, 0.1, 0.15, 0.2, 2.2, 4.2, 0))
    dispersion_df = distributions.compute_bucket_dispersion(
        golden_profile.counted_tasks
    )
    start_delay_df = dispersion_df.filter(
        "stage_id = 1 AND bucket = 'Task Start Delay'"
    )
    assert start_delay_df.first()[5:] == pytest.approx(
        (1.5, 1.909625, 1.102522), abs=1e-6
    )


def test_accepts_bucket_as_ranking_key(golden_profile):
    breakdown = runtime_breakdown(golden_profile, "max", key="Task Start Delay")
    assert as_dict(breakdown, "bucket", "seconds") == pytest.approx(
        golden.get_expected_breakdown("median")
    )


def test_detailed_breakdown_sums_to_wall_time_with_accumulable_subtracted(
    golden_profile,
):
    detailed = runtime_breakdown(golden_profile, fold=False, subtract_accumulable=True)
    seconds = as_dict(detailed, "bucket", "seconds")
    assert sum(seconds.values()) == pytest.approx(30)
    assert (seconds["Fetch Wait Time"], seconds["Task Overhead Time"]) == pytest.approx(
        (0.6, 3)
    )


def test_phases_default_to_call_sites_without_settings(spark):
    profile = Profile.from_lines(make_log_lines_df(spark, golden.LINES))
    seconds = as_dict(runtime_breakdown(profile), "bucket", "seconds")
    assert seconds["load at Job.scala"] == pytest.approx(6.4)
    assert seconds["Driver Compute Time"] == pytest.approx(10)


def test_every_mode_reconciles_with_wall_time(messy_profile):
    rows = (
        validation.reconcile_wall_time(messy_profile, MODES)
        .filter("wall_ms IS NOT NULL")
        .collect()
    )
    assert {row.mode for row in rows} == set(MODES)
    assert {row.residual_ms for row in rows} == {0}


def test_published_breakdown_supports_run_id_pushdown_and_rejects_overwrite(
    spark, tmp_path
):
    lines = make_log_lines_df(spark, golden.LINES)
    settings = Settings.from_config(spark, golden.CONFIG)
    output = str(tmp_path / "out")
    jobs.publish_breakdown(lines, settings, output, mode="max")
    published_df = spark.read.parquet(output).filter(f"run_id = '{golden.RUN_ID}'")
    assert as_dict(published_df, "bucket", "seconds") == pytest.approx(
        golden.get_expected_breakdown("max")
    )
    assert f"EqualTo(run_id,{golden.RUN_ID})" in get_physical_plan(published_df)
    with pytest.raises(Exception, match="already exists"):
        jobs.publish_breakdown(lines, settings, output)


def test_inconsistent_task_timings_fail_validation(golden_profile):
    tasks = golden_profile.counted_tasks
    with pytest.raises(Exception, match="timing identity broken by task"):
        validate_task_timings(
            tasks.withColumn("end_wait_ms", tasks["end_wait_ms"] + 1)
        ).collect()


@pytest.mark.parametrize("modes", [("fastest",), ("min", "min"), ()])
def test_rejects_invalid_modes_before_reading_input(spark, modes):
    with pytest.raises(ValueError, match="mode"):
        breakdowns.ranked_breakdown(spark, "no such folder", modes)
