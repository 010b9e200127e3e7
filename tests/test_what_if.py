"""Test the distributed task replay against a pure-Python reference implementation."""

import pytest

from runclock.operators import what_if
from runclock.plans.diagnostics import what_if_runtime
from tests.compare import assert_same_rows, run_reference_sql
from tests.logs import make_log_rows, stage_event, task, write_tables


def _replay(durations: list[int], slots: int) -> int:
    slot_end_times = [0] * slots
    for duration in durations:
        slot_end_times[slot_end_times.index(min(slot_end_times))] += max(duration, 0)
    return max(slot_end_times)


@pytest.mark.parametrize("tables", ["sample_tables", "messy_tables"])
def test_all_scenarios_match_reference_replay(request, spark, tables):
    folder = request.getfixturevalue(tables)
    tasks = run_reference_sql(folder, "tasks_against_typical").sort_values(
        ["launch_ms", "task_id"]
    )
    tasks["tamed"] = tasks.typical_ms.where(tasks.straggler, tasks.duration_ms)
    tasks["bare"] = tasks[["duration_ms", "run_ms"]].min(axis=1)
    wall_s_by_run = (
        run_reference_sql(folder, "run_time").set_index("run_id").wall_s.to_dict()
    )
    expected = []
    for run_id, run_tasks in tasks.groupby("run_id"):
        launch_ms, finish_ms = (
            run_tasks.launch_ms.to_numpy(),
            run_tasks.finish_ms.to_numpy(),
        )
        peak_concurrency = max(
            1, *(int(((launch_ms <= ts) & (ts < finish_ms)).sum()) for ts in launch_ms)
        )
        stages = [stage for _, stage in run_tasks.groupby(["stage_id", "attempt"])]
        as_run_ms = sum(
            _replay(stage.duration_ms.tolist(), peak_concurrency) for stage in stages
        )
        for scenario, slots, column in [
            ("as_run", peak_concurrency, "duration_ms"),
            ("half_cores", -(-peak_concurrency // 2), "duration_ms"),
            ("double_cores", 2 * peak_concurrency, "duration_ms"),
            ("no_stragglers", peak_concurrency, "tamed"),
            ("no_overhead", peak_concurrency, "bare"),
        ]:
            replay_ms = sum(_replay(stage[column].tolist(), slots) for stage in stages)
            predicted_s = (
                wall_s_by_run[run_id] - (as_run_ms - replay_ms) / 1e3
                if run_id in wall_s_by_run
                else None
            )
            expected.append(
                (run_id, scenario, slots, replay_ms, as_run_ms - replay_ms, predicted_s)
            )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert_same_rows(what_if_runtime(session, folder).collect(), expected)


def test_replays_only_stages_not_computable_from_aggregates(
    spark, tmp_path, monkeypatch
):
    stages = [[10] * 5, [10, 12, 0], [10, 11, 12]]
    events = [
        stage_event(stage_id, 1000 * stage_id, 1000 * stage_id + 900)
        for stage_id in range(len(stages))
    ]
    for stage_id, durations in enumerate(stages):
        for task_index, ms in enumerate(durations):
            launch_ms = 1000 * stage_id + 100 * (task_index // 2)
            events.append(
                task(
                    10 * stage_id + task_index,
                    stage_id,
                    launch_ms,
                    launch_ms + ms,
                    run=ms,
                )
            )
    original_replay, replayed = what_if._replay, set()

    def replay_spy(tasks):
        replayed.update(map(tuple, tasks.select("stage_id", "slots").collect()))
        return original_replay(tasks)

    monkeypatch.setattr(what_if, "_replay", replay_spy)
    rows = what_if_runtime(
        spark, write_tables(tmp_path, log_lines=make_log_rows("a", events))
    ).collect()
    assert sorted((row.slots, row.replay_ms) for row in rows) == [
        (slots, sum(_replay(durations, slots) for durations in stages))
        for slots in (1, 2, 2, 2, 4)
    ]
    assert replayed == {(2, 2)}
