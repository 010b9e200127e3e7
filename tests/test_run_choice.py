"""Test that reports filtered by run return the selected runs and skip decoding the rest."""

import pytest

from runclock import EventLog, Inputs
from runclock.plans import sql
from runclock.plans.catalog import REPORTS
from runclock.plans.run_reports import RunReports, publish_run_reports
from runclock.sources import run_choice
from runclock.sources.tables import SCHEMAS, create_literal_table
from tests import golden
from tests.compare import (
    as_dict,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)
from tests.logs import (
    end,
    make_log_lines_df,
    make_log_rows,
    stage_event,
    start,
    task,
    write_tables,
)
from tests.traffic import collect_row_metrics

RUN_FILTERED_REPORTS = [
    "compare_to_baseline",
    "baseline_gap_attribution",
    "select_tasks",
    "task_accumulable",
]


@pytest.fixture
def decodings(monkeypatch) -> list[str]:
    """Capture the physical plan each time raw log lines are decoded."""
    plans, original_store = [], EventLog.store

    def store_spy(events, *args):
        plans.append(get_physical_plan(events))
        return original_store(events, *args)

    monkeypatch.setattr(EventLog, "store", store_spy)
    return plans


@pytest.fixture
def fleet(tmp_path) -> str:
    return write_tables(
        tmp_path,
        log_lines=[
            row
            for run_id in "abcd"
            for row in make_log_rows(run_id, [start(0), stage_event(0, 1, 2)])
        ],
        runs=[("a", "x", 1, ""), ("b", "x", 2, ""), ("c", "y", 1, "")],
        baseline=[("other", algo, 1, "Read", 1.0) for algo in "xy"],
    )


@pytest.mark.parametrize(
    "name", [*RUN_FILTERED_REPORTS, "scaling_study", "publish_run_reports"]
)
def test_irrelevant_runs_are_filtered_out_before_parsing(
    spark, messy_tables, decodings, name
):
    REPORTS[name](spark, messy_tables)
    parser_input_plan = decodings[-1].partition("from_json(")[2]
    plan_prefix, _, plan_suffix = parser_input_plan.partition("LeftSemi")
    assert (
        "BroadcastHashJoin" in plan_prefix
        and "Exchange" not in plan_prefix + plan_suffix.partition("FileScan")[0]
    )


def test_result_is_unchanged_when_runs_exceed_broadcast_limit(
    spark, messy_tables, monkeypatch
):
    monkeypatch.setattr(run_choice, "MAX_BROADCAST_RUNS", 0)
    result = REPORTS["task_accumulable"](spark, messy_tables)
    assert (
        assert_matches_sql(
            result, messy_tables, sql.build_statement("task_accumulable")
        )
        > 0
    )


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({"run_ids": ["a", "d", "unknown"]}, "ad"),
        ({"algos": "x"}, "ab"),
        ({"run_ids": ["b", "c"], "algos": ["x"]}, "b"),
        ({"run_ids": []}, ""),
    ],
)
def test_reports_filter_by_run_ids_and_algorithms(spark, fleet, choice, expected):
    for source in (fleet, Inputs(spark, fleet).decoded()):
        rows = REPORTS["stage_durations"](spark, source, **choice).collect()
        assert "".join(sorted(row.run_id for row in rows)) == expected


def test_run_id_filter_is_pushed_down_and_algorithm_filter_applies_to_baseline(
    spark, fleet
):
    assert "In(run_id, [a,b])" in get_physical_plan(
        REPORTS["task_table"](spark, fleet, run_ids=["a", "b"])
    )
    assert REPORTS["load_baseline"](spark, fleet, algos="y").select(
        "algo"
    ).collect() == [("y",)]


def test_republishing_run_replaces_its_rows_and_preserves_other_runs(
    spark, golden_tables, tmp_path
):
    def publish(other_run_events: list[dict], **filters):
        lines = make_log_lines_df(
            spark, golden.LINES + make_log_rows("other", other_run_events)
        )
        inputs = Inputs(spark, golden_tables, {"log_lines": lines})
        return publish_run_reports(spark, inputs, str(tmp_path), **filters)

    publish(
        [start(0), stage_event(0, 1, 2)],
        run_ids=["other", golden.RUN_ID, "lost", "other"],
    )
    report_index = publish([start(0), end(4000)], run_ids="other")
    assert_same_rows(
        report_index.filter("report IN ('run_summary', 'driver_timeline')").collect(),
        [
            (golden.RUN_ID, "run_summary", "solver", 2, True, 1, 30.0),
            (golden.RUN_ID, "driver_timeline", "solver", 2, True, 7, 30.0),
            ("other", "run_summary", None, None, True, 1, 4.0),
            ("other", "driver_timeline", None, None, True, 0, None),
            ("lost", "run_summary", None, None, False, 0, None),
            ("lost", "driver_timeline", None, None, False, 0, None),
        ],
    )
    stored = RunReports(spark, tmp_path).table("runtime_breakdown")
    assert as_dict(stored, "bucket", "seconds") == pytest.approx(
        golden.get_expected_breakdown()
    )


def test_publishing_does_not_broadcast_stages_or_tasks(spark, tmp_path):
    num_stages = 200
    events = [
        event
        for n in range(num_stages)
        for event in (stage_event(n, n, n + 1), task(n, n, n, n + 1))
    ]
    folder = write_tables(
        tmp_path, log_lines=make_log_rows("a", [start(0), *events, end(num_stages)])
    )
    row_metrics = collect_row_metrics(
        lambda: publish_run_reports(spark, folder, run_ids="a")
    )
    assert 0 < row_metrics["broadcast"] < num_stages < row_metrics["written"]


def test_only_selected_runs_are_stored_when_runs_exceed_broadcast_limit(
    spark, fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_choice, "MAX_BROADCAST_RUNS", 0)
    publish_run_reports(spark, fleet, str(tmp_path / "reports"), run_ids=["a", "d"])
    for name in ("run_summary", "runtime_breakdown", "driver_timeline"):
        stored = RunReports(spark, tmp_path / "reports").table(name)
        assert {row.run_id for row in stored.collect()} == {"a", "d"}


def test_all_invalid_baseline_rows_are_reported(spark, tmp_path, caplog):
    timings = [
        ("other", "x", nodes, "Read", None if nodes else 1.0) for nodes in range(26)
    ]
    inputs = Inputs(
        spark,
        tables={"baseline": create_literal_table(spark, timings, SCHEMAS["baseline"])},
    )
    chart = REPORTS["baseline_breakdown"](spark, inputs, str(tmp_path / "unusable"))
    assert (
        sorted(spark.read.parquet(str(tmp_path / "unusable")).collect()) == timings[1:]
    )
    assert chart.count() == 1 and "25 baseline rows" in caplog.text
