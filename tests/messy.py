"""Generate small, random, deliberately corrupted event logs and settings for tests.

Timestamps are coarse-grained so that ties are frequent. Bucket names collide with each other and
with the built-in names in every combination, and any event field can be missing or malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.logs import (
    end,
    event,
    executor_event,
    job_end,
    job_start,
    make_log_rows,
    stage_event,
    start,
    task,
    write_tables,
)

NUM_RUNS = 36
EPOCH_MS = int(datetime(2025, 2, 27, 23, 58, tzinfo=UTC).timestamp() * 1000)

STAGE_NAMES = [
    *("a at X:1", "a at X:2", "b at Y:7", "A at X:1"),
    *("Scheduler Delay", ":5", '集 "q"\n:1:2', None),
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t ",
        "\N{NO-BREAK SPACE}",
        "null",
        "[]",
        "{}",
        '{"Event":5}',
        '{"Event":null}',
    ),
    *('{"Event":""}', ' {"Event":"Custom"}\t', "dropped SparkListenerTaskEnd"),
    '{"Event":"SparkListenerApplicationEnd","Timestamp":1',
    '{"Event":"SparkListenerApplicationEnd","Timestamp":1} and more',
    '{"Event":"SparkListenerApplicationEnd","Timestamp":1}}',
    '{"Event":"SparkListenerApplicationEnd","Timestamp":NaN}',
    '[{"Event":"SparkListenerApplicationEnd","Timestamp":1}]',
    '{"Event":"Note","About":{"Event":"SparkListenerExecutorAdded"}}',
]
ACCUMULATOR_UPDATES = [
    7,
    "12",
    1.5,
    "0.0000005",
    "-0.0000025",
    "1e2",
    9000,
    "NaN",
    "",
    "n/a",
    None,
    [1],
    True,
]

SETTINGS = {
    "phase_rules": [
        ("one", "a at X", None, "Read"),
        ("one", "a at X", 2, "Task Overhead Time"),
        ("one", "b at Y", None, "Timer"),
        ("one", "unused", 3, "Never"),
        ("twö", "a at X", None, "Fetch Wait Time"),
        ("twö", "b at Y", None, "Task Start Delay"),
        ("twö", "", None, "Time Waiting Until Stage End"),
        ("twö", "A at X", None, "\U0001f600"),
        ("three", "a at X", 1, "Driver Compute Time"),
        ("three", "b at Y", None, "\uffee"),
        ("retired", "a at X", None, "Read"),
    ],
    "driver_labels": [
        *(
            ("one", "Read", 0),
            ("one", "Wrap", -1),
            ("one", "Also", 2),
            ("one", "Far", -7),
        ),
        *(
            ("twö", "Shuffle Write Time", -2),
            ("twö", "\uffee", 1),
            ("retired", "Gone", 0),
        ),
    ],
    "accumulables": [
        ("one", "t ms", "Timer"),
        ("twö", "t ms", "Shuffle Write Time"),
        ("three", "never", "Getting Result Time"),
    ],
    "excluded_stages": [
        ("one", 1),
        ("one", 1),
        ("twö", 4),
        ("three", 99),
        ("retired", 0),
    ],
    "bucket_layouts": [
        (
            "one",
            ["Wrap", None, "Nope"],
            ["Read", "Wrap"],
            ["Read", "Timer", "Also"],
            None,
        ),
        ("twö", [], None, None, None),
        ("three", ["x"], None, None, ["\uffee", "a at X", "\uffee"]),
    ],
    "baseline": [
        (
            platform,
            algo,
            nodes,
            bucket,
            seconds if platform == "mpi" else -seconds / nodes,
        )
        for platform in ("mpi", "gpu")
        for algo, nodes in (("one", 2), ("one", 4), ("three", 2), ("retired", 8))
        for bucket, seconds in (
            ("Read", 4.5),
            ("read", 1.0),
            ("Timer", 0.0),
            ("a at X", 2.0),
        )
    ]
    + [("mpi", "twö", 2, "Read", None), ("mpi", "one", 2, "Wrap", float("nan"))]
    + [("mpi", "one", 8, "Wrap", float("inf"))],
}


class _RunGenerator:
    """Generate random listener events for a single run."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.now = EPOCH_MS + rng.choice([0, 0, 1, 2, 4, 9]) * 86_400_000
        self.next_task = 0
        self.events = [
            event("LogStart", {"Spark Version": self.text("3.5.1", "1.6", "unknown")})
        ]
        self.events += [
            start(self.number(self.now + 100 * n)) for n in range(self.repeats())
        ]
        for _ in range(rng.randrange(4)):
            executor_id = self.text("1", "01", "driver", "idle")
            cores = self.number(0, 2, 4)
            self.events.append(
                executor_event(executor_id, self.number(self.now), cores)
            )
        for stage_id in sorted(rng.sample(range(12), rng.choice([0, 1, 2, 4, 6, 10]))):
            for attempt in rng.choice([[None], [0], [0], [0, 1], [1, 3, 4]]):
                self.add_stage(stage_id, attempt)
            if rng.random() < 0.6:
                self.add_job(stage_id)
        for _ in range(self.repeats()):
            self.events.append(end(self.number(self.now + 700, self.now - 900)))

    def repeats(self) -> int:
        return self.rng.choice([0, 1, 1, 1, 1, 1, 1, 2])

    def number(self, *values):
        return self.rng.choice(
            [None, "soon", {}] if self.rng.random() < 0.02 else values
        )

    def text(self, *values):
        return None if self.rng.random() < 0.04 else self.rng.choice(values)

    def add_job(self, last_stage_id: int) -> None:
        rng, job_id = self.rng, self.rng.randrange(8)
        for _ in range(self.repeats()):
            candidate_ids = [last_stage_id, *rng.choices(range(12), k=3)]
            submit_ms = self.number(self.now - 3000, self.now - 9000)
            stage_ids = rng.choice([candidate_ids] * 5 + [[], None])
            self.events.append(job_start(self.number(job_id), submit_ms, stage_ids))
        for _ in range(self.repeats()):
            result = self.text("JobSucceeded", "JobFailed")
            self.events.append(
                job_end(job_id, self.number(self.now, self.now + 10), result)
            )

    def add_stage(self, stage_id: int, attempt: int | None) -> None:
        rng = self.rng
        submit_ms = self.now + rng.choice([0, 100, 500, -1500, 50_000])
        name = rng.choice(STAGE_NAMES + STAGE_NAMES[:1] * 4)
        submitted = stage_event(
            stage_id, submit_ms, None, name, attempt=attempt, kind="StageSubmitted"
        )
        self.events.append(submitted)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 7, 40])):
            self.add_task(stage_id, attempt, submit_ms)
        self.now = submit_ms + rng.choice([0, 2000, 3000, 3000, 6000, -100])
        if rng.random() < 0.3:
            removed_ms = self.number(submit_ms, self.now, self.now + 1)
            self.events.append(
                executor_event(self.text("1", "01"), removed_ms, kind="ExecutorRemoved")
            )
        for repeat_index in range(self.repeats()):
            times = self.number(submit_ms), self.number(self.now + 100 * repeat_index)
            parents = rng.choice(
                [None, [], rng.choices(range(12), k=4), [stage_id - 1]]
            )
            options = {
                "attempt": attempt,
                "parents": parents,
                "planned": self.number(0, 2, 5, -1),
            }
            failure = rng.choice([None] * 6 + ["lost", ""])
            completed = stage_event(
                self.number(stage_id), *times, name, failure=failure, **options
            )
            self.events.append(completed)

    def add_task(self, stage_id: int, attempt: int | None, submit_ms: int) -> None:
        rng = self.rng
        self.next_task += 1
        task_id = self.number(*[self.next_task] * 30, 1)
        launch_ms = submit_ms + rng.choice([0, 0, 100, 500, 1500, 2000, 2001, -100])
        common_fields = {
            "attempt": attempt,
            "executor": self.text("1", "1", "01", "driver"),
        }
        for _ in range(self.repeats()):
            self.events.append(
                task(task_id, stage_id, launch_ms, 0, kind="TaskStart", **common_fields)
            )
        for _ in range(self.repeats()):
            finish_ms = launch_ms + rng.choice(
                [0, 500, 500, 750, 1000, 1000, 4000, -100]
            )
            fields = {
                "host": self.text("h1", "h2", "H1", "", "h3"),
                "locality": self.text("ANY", "PROCESS_LOCAL"),
                "reason": self.text("Success", "TaskKilled", "unknown"),
                "failed": rng.choice([False] * 8 + [True, None, "maybe"]),
                "killed": rng.choice([False] * 6 + [True, None]),
                "speculative": rng.choice([False, False, True, None]),
                "getting_result": self.number(0, 0, None, finish_ms - 50, finish_ms),
                "deserialize": self.number(0, 10, 200),
                "run": self.number(0, 300, 400, 900, 5000, -5),
                "serialize": self.number(0, 5),
                "gc": self.number(None, 0, 30),
                "index": self.number(*range(6)),
                "cpu_ns": self.number(None, 0, 250_000_000),
                "spilled_bytes": self.number(None, 0, 4096),
                "result_bytes": self.number(1408, 0),
                "fetch": self.number(None, None, 0, 40),
                "write_ns": self.number(None, 0, 1, 2_500_001),
                "input_bytes": self.number(None, 0, 1000, 5000),
                "remote_bytes": self.number(None, None, 70),
                "timers": [
                    (
                        rng.choice(["t ms", "t ms", "T ms", "rows", None]),
                        rng.choice(ACCUMULATOR_UPDATES),
                    )
                    for _ in range(rng.randrange(3))
                ]
                or rng.choice([[], None]),
                "plugin": rng.choice(
                    [None, {"a": {"b": {"c": {"IoTime": 1.5, "time": 2, "Time": "3"}}}}]
                    + [
                        {
                            "Times": [{"WaitTime": 1}],
                            "OnTime": True,
                            "Time": {"x": 1, "Time": -4},
                        }
                    ]
                ),
            }
            times = self.number(launch_ms), self.number(finish_ms)
            self.events.append(
                task(task_id, self.number(stage_id), *times, **common_fields, **fields)
            )


def _serialize_event(rng: random.Random, fields: dict) -> str:
    text = json.dumps(
        fields,
        separators=rng.choice([(",", ":"), (" , ", " :\t")]),
        sort_keys=rng.random() < 0.3,
        ensure_ascii=rng.random() < 0.5,
    )
    return (
        text.replace("SparkListener", "Spark\\u004cistener")
        if rng.random() < 0.05
        else text
    )


def run_ids() -> list[str]:
    return ["run é/1", "_run.gz", *(f"run-{number}" for number in range(2, NUM_RUNS))]


def log_lines(seed: int) -> list[tuple]:
    """Generate shuffled rows for the ``log_lines`` table, including duplicates."""
    rng = random.Random(seed)
    rows = [
        ("only junk", 1, datetime(2025, 3, 1), "?"),
        ("only unknown events", 5, datetime(2025, 4, 1), '{"Event":"Custom"}'),
        *make_log_rows(
            "only a loop",
            [stage_event(n * n, 100 * n, 100 * n + n % 3) for n in range(6)],
        ),
    ]
    for run_id in run_ids():
        run = _RunGenerator(rng)
        lines = [_serialize_event(rng, run_event) for run_event in run.events]
        for edge_case_line in rng.sample(EDGE_CASE_LINES, 3):
            lines.insert(rng.randrange(len(lines) + 1), edge_case_line)
        line_no = rng.choice([0, -50])
        written_at = datetime(1970, 1, 1) + timedelta(milliseconds=run.now)
        for line in lines:
            line_no += rng.choice([1, 1, 1, 2, 10**10])
            collection_delay = timedelta(
                seconds=rng.choice([0, 0, 0, 590, 600, 86_400 * 2])
            )
            rows.append((run_id, line_no, written_at + collection_delay, line))
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def write(folder: Path, seed: int) -> str:
    """Generate all input tables, write them to ``folder`` and return its path."""
    rng = random.Random(seed)
    algos = ["one", "one", "one", "twö", "twö", "three", "bare"]
    runs = [
        (
            run_id,
            rng.choice(algos),
            rng.choice([2, 2, 2, 4, 8, 16, 0, None]),
            rng.choice("x/"),
        )
        for run_id in [*run_ids()[:-4], "never ran"]
    ]
    selections = [
        (
            selection_id,
            rng.choice([*run_ids()[:12], "never ran"]),
            rng.choice([None, None, 0, 2, 5]),
            rng.choice([None, None, "1", "01"]),
            rng.choice(
                [None, None, "Read", "Timer", "Fetch Wait Time", "Task Overhead Time"]
            ),
        )
        for selection_id in range(90)
    ]
    return write_tables(
        folder,
        log_lines=log_lines(seed),
        runs=runs,
        task_selections=selections,
        **SETTINGS,
    )
