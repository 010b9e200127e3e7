"""Test non-default report and job options, which the reference SQL does not cover."""

import pytest

from runclock import Settings, baseline_from_mapping
from runclock.keys import STAGE_EXECUTOR_KEY
from runclock.operators import charts, comparison, timelines
from runclock.operators.representatives import get_representative_buckets
from runclock.operators.validation import ValidationError
from runclock.plans import jobs
from runclock.sources.baseline import filter_invalid_timings
from runclock.sources.tables import create_literal_table
from tests import golden
from tests.compare import as_dict
from tests.logs import make_log_lines_df

REGISTERED_BREAKDOWN_SCHEMA = (
    "run_id string, algo string, nodes int, bucket string, seconds double"
)


def test_task_timeline_filters_by_stage_and_executor(golden_profile):
    rows = timelines.task_timeline(
        golden_profile, stage_ids=[1], executor_ids=[1]
    ).collect()
    assert {(row.task_id, row.lane) for row in rows} == {(2, 1), (4, 2)}
    assert sorted(
        (row.start_ns // 10**6, row.bucket) for row in rows if row.task_id == 2
    ) == [
        (100, "Executor Deserialize Time"),
        (200, "Scheduler Delay"),
        (380, "Fetch Wait Time"),
        (680, "Multiply"),
        (4080, "QR"),
        (4680, "Result Serialization Time"),
    ]


def test_executor_timeline_supports_random_mode_and_skips_stages_not_run_on_executor(
    golden_profile,
):
    modes = ("min", "max", "random")
    rows = timelines.executor_timeline(
        golden_profile, modes, executor_ids=["2"], seed=3
    ).collect()
    selected_tasks = {(row.mode, row.stage_id, row.task_id) for row in rows}
    assert selected_tasks == {
        (mode, *task_key) for mode in modes for task_key in [(0, 1), (1, 3)]
    }


def test_random_task_per_executor_keeps_separate_overhead_buckets_when_fold_is_false(
    golden_profile,
):
    buckets = get_representative_buckets(
        golden_profile, ["random"], STAGE_EXECUTOR_KEY, fold=False, seed=1
    )
    fetch_waits = buckets.filter(
        "stage_id = 1 AND executor_id = '1' AND bucket = 'Fetch Wait Time'"
    )
    assert as_dict(fetch_waits, "task_id", "seconds") in ({2: 0.3}, {4: 0.6})


def test_baseline_from_mapping_is_stacked_and_invalid_timings_are_reported(spark):
    timings = {
        100: {"Read": 4, "Solve": 1.5, "Lost": None},
        "50": {"Solve": 3, "Odd": float("nan")},
    }
    baseline = baseline_from_mapping(spark, "mpi", "solver", timings)
    config = {"algorithms": {"solver": {"bucket_order": {"middle": ["Solve"]}}}}
    chart = charts.build_baseline_chart(
        baseline, Settings.from_config(spark, config).bucket_layouts
    )
    assert sorted(row[2:] for row in chart.collect()) == [
        (50, "Solve", 1, 1, 3, 0, 3),
        (100, "Read", 2, 2, 4, 1.5, 5.5),
        (100, "Solve", 2, 1, 1.5, 0, 1.5),
    ]
    assert as_dict(filter_invalid_timings(baseline), "bucket", "nodes") == {
        "Lost": 100,
        "Odd": 50,
    }


def test_comparison_can_keep_baseline_only_buckets(spark):
    breakdown_rows = [("r", "a", 2, "Read", 6.0), ("r", "a", 2, "Delay", 1.0)]
    breakdown = create_literal_table(spark, breakdown_rows, REGISTERED_BREAKDOWN_SCHEMA)
    baseline = baseline_from_mapping(
        spark, "mpi", "a", {2: {"Read": 2, "Align": 5}, 4: {"Far": 1}}
    )
    rows = comparison.compare_to_baseline(
        breakdown, baseline, keep_baseline_only=True
    ).collect()
    assert {row.bucket: row[5:] for row in rows} == {
        "Read": (1, 6, 2, 3),
        "Delay": (2, 1, None, None),
        "Align": (3, None, 5, None),
    }


def test_strict_checks_pass_valid_logs_and_write_invalid_records_on_failure(
    spark, tmp_path
):
    lines = make_log_lines_df(spark, golden.LINES)
    settings = Settings.from_config(spark, golden.CONFIG)
    assert jobs.check_logs(lines, settings, f"{tmp_path}/good", strict=True).first().ok
    truncated_lines = make_log_lines_df(spark, golden.LINES[:-2])
    with pytest.raises(ValidationError, match=golden.RUN_ID):
        jobs.check_logs(truncated_lines, settings, f"{tmp_path}/bad", strict=True)
    invalid_tasks = spark.read.parquet(f"{tmp_path}/bad/tasks")
    assert as_dict(invalid_tasks, "task_id", "reason") == {5: "failed", 6: "no_stage"}


def test_strict_audit_allows_unused_settings_but_rejects_conflicting_labels(spark):
    def run_audit(**overrides):
        solver_config = golden.CONFIG["algorithms"]["solver"] | overrides
        settings = Settings.from_config(
            spark, golden.CONFIG | {"algorithms": {"solver": solver_config}}
        )
        return jobs.audit_settings(
            make_log_lines_df(spark, golden.LINES), settings, strict=True
        )

    assert as_dict(run_audit(excluded_stages=[9]), "finding", "subject") == {
        "unused_exclusion": "9"
    }
    with pytest.raises(ValidationError, match="label_clash"):
        run_audit(driver_labels={"Last": -1, "Fourth": 3})


def test_unknown_config_key_is_rejected(spark):
    with pytest.raises(ValueError, match="phase_rules"):
        Settings.from_config(spark, {"algorithms": {"solver": {"phase_rules": {}}}})
