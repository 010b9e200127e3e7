"""Check that host contention is exact for interleaved runs and its cost is linear in task count."""

import random

from runclock.operators import contention
from runclock.plans import sql
from runclock.plans.diagnostics import host_contention
from tests.compare import assert_matches_sql
from tests.logs import make_log_rows, stage_event, task, write_tables
from tests.traffic import collect_row_metrics


def test_rows_shuffled_and_written_are_bounded_with_skewed_task_durations(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tasks = [
        task(n, 0, n << 30, (n << 30) + (1 << n % 25), host="h") for n in range(1, 201)
    ]
    lines = make_log_rows("a", [stage_event(0, 0, 1 << 40), *tasks]) + make_log_rows(
        "b", tasks[:1]
    )
    tables_dir = write_tables(tmp_path, log_lines=lines)
    row_metrics = collect_row_metrics(lambda: host_contention(session, tables_dir))
    assert (
        len(tasks) < row_metrics["shuffled"] + row_metrics["written"] < 20 * len(tasks)
    )


def test_host_contention_matches_reference_sql_across_pages(
    splitting_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(contention, "ARRIVALS_PER_PAGE", 3)
    rng = random.Random(1)

    def generate_run_log(run_id: str) -> list[tuple]:
        launch_times = [rng.randrange(1, 120) for _ in range(8)]
        tasks = [
            task(
                n,
                0,
                launch_ms,
                launch_ms + rng.choice([0, 1, 1, 2, 3, 5, 40]),
                host=rng.choice("ghi"),
            )
            for n, launch_ms in enumerate(launch_times)
        ]
        return make_log_rows(run_id, [stage_event(0, 0, 200), *tasks])

    tables_dir = write_tables(
        tmp_path,
        log_lines=[row for run in "abcdefghijkl" for row in generate_run_log(run)],
    )
    result = host_contention(splitting_spark, tables_dir)
    assert (
        assert_matches_sql(result, tables_dir, sql.build_statement("host_contention"))
        > 30
    )
