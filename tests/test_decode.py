"""Test log line classification, event field parsing and event deduplication."""

import json

from runclock import EventLog
from runclock.functions.event_kinds import (
    PROFILED_KINDS,
    STAGE_COMPLETED,
    TASK_END,
    TASK_AND_STAGE_KINDS,
)
from runclock.operators.catalogs import extract_task_time_metrics
from runclock.operators.decode import (
    classify_lines,
    decode_events,
    decode_lines,
    deduplicate_events,
)
from runclock.plans.inputs import open_lines
from tests.compare import get_physical_plan
from tests.logs import end, make_log_lines_df, make_log_rows, stage_event, start, task

# Synthetic lines, most of them deliberately corrupted, mapped to their expected (status, event).
EXPECTED_CLASSIFICATIONS = {
    None: ("blank", None),
    " \t": ("blank", None),
    "\N{NO-BREAK SPACE}": ("malformed", None),
    '{"Event":"A"}': ("event", "A"),
    ' { "x" : [ ] , "\\u0045vent" : "\\u0041" }\t': ("event", "A"),
    '{"Event":""}': ("event", ""),
    '{"Event":"A","x":1,"x":2}': ("event", "A"),
    '{"Event":"A","big":"' + "x" * 200_000 + '"}': ("event", "A"),
    '{"Event":"A"': ("malformed", None),
    '{"Event":"A","x":[1': ("malformed", None),
    '{"Event":"A"} trailing': ("malformed", None),
    '{"Event":"A"}{"Event":"B"}': ("malformed", None),
    '{"Event":"A"},{"Event":"B"}': ("malformed", None),
    '{"Event":"A"}]': ("malformed", None),
    '{"Event":"A",}': ("malformed", None),
    '{"Event":"A","x":NaN}': ("malformed", None),
    '{"Event":"A","x":"\\q"}': ("malformed", None),
    "{'Event':'A'}": ("malformed", None),
    '[{"Event":"A"}]': ("malformed", None),
    '{"Event":5}': ("malformed", None),
    '{"Event":{"a":1,"a":2}}': ("malformed", None),
    '{"event":"A"}': ("malformed", None),
    '{"x":{"Event":"A"}}': ("malformed", None),
    "null": ("malformed", None),
}


def test_event_requires_single_json_object_with_string_event_name(spark):
    classified = classify_lines(
        make_log_lines_df(spark, make_log_rows("r", EXPECTED_CLASSIFICATIONS))
    ).collect()
    assert {
        row.line: (row.status, row.event) for row in classified
    } == EXPECTED_CLASSIFICATIONS


def test_type_mismatch_is_treated_as_missing_without_affecting_other_fields(spark):
    invalid_fields = {
        "run": "7",
        "deserialize": 1.5,
        "gc": [1],
        "fetch": 10**30,
        "failed": "yes",
    }
    event = task(1, 0, 10, 20, serialize=3, **invalid_fields)
    (row,) = decode_events(
        make_log_lines_df(spark, make_log_rows("r", [event])), [TASK_END]
    ).collect()
    assert (row.run_ms, row.deserialize_ms, row.gc_ms, row.fetch_wait_ms) == (None,) * 4
    assert (row.failed, row.serialize_ms, row.attempt, row.bytes_read) == (
        False,
        3,
        0,
        0,
    )


def test_string_fields_accept_only_json_strings(spark):
    events = [
        task(1, 0, 10, 20, executor={"a": 1}),
        task(2, 0, 10, 20, executor=7),
        task(3, 0, 10, 20, executor="7", host=["h"], locality=True, reason="{}"),
        stage_event(0, 0, 30, {"x": 1}, failure=False),
        stage_event(1, 0, 30, "7:1", failure=""),
    ]
    log = EventLog.from_lines(make_log_lines_df(spark, make_log_rows("r", events)))
    tasks = log.tasks.select("task_id", "executor_id", "host", "locality", "reason")
    assert tasks.collect() == [(3, "7", None, None, "{}")]
    stages = log.stages.select("stage_id", "stage_name", "call_site", "failed")
    assert sorted(stages.collect()) == [(0, "", "", False), (1, "7:1", "7", True)]


def test_invalid_array_element_does_not_affect_other_elements(spark):
    timer = {"Name": "t", "Update": 5}
    accumulable_cases = [
        [7, timer, [timer], "x", None, {"Name": "u", "Update": "0.25"}],
        [
            {"Name": 5, "Update": 1},
            {"Name": "5", "Update": 2.5},
            {"Name": {}, "Update": 3},
        ],
        json.dumps([timer]),
    ]
    events = [
        task(task_id, 0, 10, 20, run=3) for task_id in range(len(accumulable_cases))
    ]
    for event, entries in zip(events, accumulable_cases, strict=True):
        event["Task Info"] = {"Accumulables": entries, **event["Task Info"]}
    events.append(
        stage_event(3, 0, 30, parents=[0, "x", "1", 1.5, None, [4], 10**30, 2])
    )
    log = EventLog.from_lines(make_log_lines_df(spark, make_log_rows("r", events)))
    named_accumulables = {
        row.task_id: [
            tuple(entry) for entry in row.accumulables or [] if entry and entry.Name
        ]
        for row in log.tasks.filter("run_ms = 3").collect()
    }
    assert named_accumulables == {
        0: [("t", "5"), ("u", "0.25")],
        1: [("5", "2.5")],
        2: [],
    }
    assert log.stages.first().parent_ids == [0, 2]


def test_duplicate_event_key_is_resolved_consistently_across_readers(spark):
    line = '{"Event":"SparkListenerTaskEnd",' + json.dumps(stage_event(4, 0, 9))[1:]
    lines = make_log_lines_df(spark, make_log_rows("r", [line]))
    assert classify_lines(lines).first().event == "SparkListenerStageCompleted"
    for kinds in ([STAGE_COMPLETED], TASK_AND_STAGE_KINDS):
        assert decode_events(lines, kinds).select("kind").collect() == [
            ("StageCompleted",)
        ]


def test_syntax_error_in_schema_field_makes_line_malformed(spark):
    (valid_row,) = make_log_rows("r", [task(1, 0, 10, 20, failed=True)])
    typos = [("true", "tru"), ("10", "1x")]
    corrupted = [(*valid_row[:3], valid_row[3].replace(old, new)) for old, new in typos]
    assert decode_events(make_log_lines_df(spark, corrupted), [TASK_END]).isEmpty()


def test_corrupted_line_classification_matches_python_json_regardless_of_schema(spark):
    # Two synthetic events, deliberately corrupted at every position.
    events = [
        task(1, 0, 10, 20, timers=[("t", 5)], fetch=3),
        stage_event(2, 0, 9, parents=[1]),
    ]
    lines = [
        corrupted
        for text in map(json.dumps, events)
        for offset in range(1, len(text))
        for corrupted in (
            text[:offset],
            text[:offset] + text,
            *(
                text[:offset] + typo + text[offset + 1 :]
                for typo in ["", *'{}[],:"\\x']
            ),
        )
    ]

    def is_event(line: str) -> bool:
        try:
            return "Event" in json.loads(line)
        except ValueError:
            return False

    expected = sorted(filter(is_event, lines))
    lines_df = make_log_lines_df(spark, make_log_rows("r", lines))
    for classified_df in (
        classify_lines(lines_df),
        decode_lines(lines_df, PROFILED_KINDS),
    ):
        assert (
            sorted(
                row.line for row in classified_df.filter("status = 'event'").collect()
            )
            == expected
        )


def test_deduplicates_events_by_line_order(spark):
    events = [start(None), start(1), start(2), end(8), end(9)]
    events += [task(1, 0, None, 4), task(1, 0, 3, 5), task(1, 0, 3, 6)]
    events += [stage_event(0, 2, 6), stage_event(0, 2, 7), stage_event(0, None, 8)]
    rows = make_log_rows("r", events)
    log = EventLog.from_lines(make_log_lines_df(spark, rows[::-1] + rows))
    assert [tuple(row) for row in log.bounds.collect()] == [("r", 1, 8)]
    assert [row.finish_ms for row in log.tasks.collect()] == [5]
    assert [row.complete_ms for row in log.stages.collect()] == [7]


def test_duplicate_time_metric_path_keeps_last_value(spark):
    (row,) = make_log_rows("r", [task(1, 0, 10, 20)])
    nested_json = '{"d":' * 300 + '{"Time":6}' + "}" * 300
    suffix = ',"a/xTime":1,"a":{"xTime":2},"b":{"yTime":3,"yTime":4},"b":{"zTime":5}'
    suffix += ',"c":' + nested_json + "}"
    metrics = extract_task_time_metrics(
        make_log_lines_df(spark, [(*row[:3], row[3][:-1] + suffix)])
    ).collect()
    assert {
        metric[2:] for metric in metrics if not metric.key_path.startswith("Task")
    } == {
        ("a/xTime", "xTime", 2.0),
        ("b/yTime", "yTime", 4.0),
        ("b/zTime", "zTime", 5.0),
        ("c/" + "d/" * 300 + "Time", "Time", 6.0),
    }


def test_extracts_time_metrics_outside_standard_schema(spark):
    # Synthetic task event suffixes, mapped to the metrics each adds to the standard ones.
    metrics_by_suffix = {
        "": {},
        ',"Note":"Time: 5"': {},
        ',"Gpu\\u0054ime":2': {"GpuTime": 2.0},
        ',"Time\\"":3': {'Time"': 3.0},
        ',"Idle Time" \t:4': {"Idle Time": 4.0},
        ',"Task Executor Metrics":{"MinorGCTime":0.5,"MajorGCTime":"6"}': {
            "MinorGCTime": 0.5
        },
        ',"Task Executor Metrics":[{"MinorGCTime":7}]': {},
    }
    unset_metrics = dict.fromkeys(["deserialize", "run", "serialize"])
    lines = [
        json.dumps(task(task_id, 0, 10, 20, **unset_metrics))[:-1] + suffix + "}"
        for task_id, suffix in enumerate(metrics_by_suffix)
    ]
    metrics = extract_task_time_metrics(
        make_log_lines_df(spark, make_log_rows("r", lines))
    ).collect()
    for task_id, extra_metrics in enumerate(metrics_by_suffix.values()):
        task_metrics = {
            row.metric: row.raw_value for row in metrics if row.task_id == task_id
        }
        assert task_metrics == {
            "Launch Time": 10.0,
            "Finish Time": 20.0,
            **extra_metrics,
        }


def test_all_event_kinds_share_one_parse_and_one_shuffle_with_map_side_dedup(
    spark, golden_tables
):
    events = decode_events(open_lines(spark, golden_tables), PROFILED_KINDS)
    plan = get_physical_plan(deduplicate_events(events, PROFILED_KINDS))
    assert plan.count("from_json(") == 1
    assert plan.count("Exchange ") == 1
    assert "row_number(), 1, Partial" in plan
    assert "Python" not in plan


def test_decode_pushes_down_filters_and_prunes_unused_fields(spark, golden_tables):
    plan = get_physical_plan(
        decode_events(
            open_lines(spark, golden_tables), TASK_AND_STAGE_KINDS, details=()
        )
    )
    assert "StringContains(line,SparkListenerTaskEnd)" in plan
    assert "collected_at" not in plan
    assert "Accumulables" not in plan
