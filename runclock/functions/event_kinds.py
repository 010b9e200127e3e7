"""Schemas for the Spark listener events that the profiler reads.

Each event kind defines its JSON-to-column mapping, its required fields, and how to deduplicate
events that describe the same task, stage or application.
"""

from dataclasses import dataclass, field

EVENT_PREFIX = "SparkListener"


class Field:
    """A column of a parsed event.

    ``paths`` are ``/``-separated JSON paths, all of type ``json_type``. ``value`` is a SQL template
    with placeholders ``{0}``, ``{1}``, ... for those paths. It may also reference the raw ``line``
    and ``_doubtful``, which flags a type mismatch in any field of the line. ``detail`` fields are
    parsed only on request.
    """

    def __init__(
        self, json_type: str, *paths: str, value: str = "{0}", detail: bool = False
    ):
        self.json_type = json_type
        self.paths = [path.split("/") for path in paths]
        self.value = value
        self.detail = detail


def _text(path: str, value: str = "{0}", detail: bool = False) -> Field:
    """Define a string field, read as a variant so other JSON types are not coerced to strings."""
    string_or_null = "IF(schema_of_variant({0}) = 'STRING', string({0}), NULL)"
    return Field("variant", path, value=value.format(string_or_null), detail=detail)


def _int_array_field(path: str, detail: bool = False) -> Field:
    """Define an array field that drops non-integer elements."""
    int_or_null = "IF(schema_of_variant(item) = 'BIGINT', bigint(item), NULL)"
    value = f"array_compact(transform({{0}}, item -> {int_or_null}))"
    return Field("array<variant>", path, value=value, detail=detail)


# Accumulables make up most of a task event, so they are parsed as plain strings; an Update may be
# any JSON value. An array is reparsed more strictly only if a malformed element broke the first
# parse or a Name may have been coerced from a non-string value.
_ACCUMULABLES_DDL = "array<struct<Name: string, Update: string>>"
_VALID_ACCUMULABLES_SQL = rf"""IF(
    {{0}} IS NULL AND _doubtful
        OR concat_ws('\n', '', {{0}}.Name) RLIKE r'\n(?:[-0-9\[\x7b]|true|false)',
    try_variant_get(
        try_parse_json(
            regexp_replace(get_json_object(line, "$['Task Info']"), '"Name":(?!")', '"Unnamed":')),
        '$.Accumulables', '{_ACCUMULABLES_DDL}'),
    {{0}})"""


@dataclass(frozen=True)
class EventKind:
    """The schema and deduplication rule for an event type.

    Events in the same run with equal ``identity`` columns are duplicates. The first one written
    is kept, or the last one if ``last_wins`` is set.
    """

    name: str
    fields: dict[str, Field] = field(default_factory=dict, compare=False, repr=False)
    required: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()
    last_wins: bool = False


_OR_ZERO = "coalesce({0}, 0)"
_OR_FALSE = "coalesce({0}, false)"
_TIMESTAMP_FIELDS = {"time_ms": Field("bigint", "Timestamp")}
_EXECUTOR_FIELDS = {**_TIMESTAMP_FIELDS, "executor_id": _text("Executor ID")}
_JOB_FIELDS = {"job_id": Field("bigint", "Job ID")}
_STAGE_FIELDS = {
    "stage_id": Field("bigint", "Stage Info/Stage ID"),
    "attempt": Field("int", "Stage Info/Stage Attempt ID", value=_OR_ZERO),
}
_TASK_LAUNCH_FIELDS = {
    "task_id": Field("bigint", "Task Info/Task ID"),
    "stage_id": Field("bigint", "Stage ID"),
    "attempt": Field("int", "Stage Attempt ID", value=_OR_ZERO),
    "executor_id": _text("Task Info/Executor ID"),
    "launch_ms": Field("bigint", "Task Info/Launch Time"),
}

LOG_START = EventKind(
    "LogStart", {"spark_version": _text("Spark Version")}, required=("spark_version",)
)
APPLICATION_START = EventKind(
    "ApplicationStart", _TIMESTAMP_FIELDS, required=("time_ms",)
)
APPLICATION_END = EventKind("ApplicationEnd", _TIMESTAMP_FIELDS, required=("time_ms",))
EXECUTOR_ADDED = EventKind(
    "ExecutorAdded",
    {
        **_EXECUTOR_FIELDS,
        "cores": Field("int", "Executor Info/Total Cores"),
        "host": _text("Executor Info/Host", detail=True),
    },
    identity=("line_no",),
)
EXECUTOR_REMOVED = EventKind("ExecutorRemoved", _EXECUTOR_FIELDS, identity=("line_no",))
JOB_START = EventKind(
    "JobStart",
    {
        **_JOB_FIELDS,
        "submit_ms": Field("bigint", "Submission Time"),
        "stage_ids": _int_array_field("Stage IDs"),
    },
    required=("job_id", "submit_ms"),
    identity=("job_id",),
)
JOB_END = EventKind(
    "JobEnd",
    {
        **_JOB_FIELDS,
        "complete_ms": Field("bigint", "Completion Time"),
        "result": _text("Job Result/Result"),
    },
    required=("job_id", "complete_ms"),
    identity=("job_id",),
)
STAGE_SUBMITTED = EventKind(
    "StageSubmitted",
    _STAGE_FIELDS,
    required=("stage_id",),
    identity=("stage_id", "attempt"),
)
STAGE_COMPLETED = EventKind(
    "StageCompleted",
    {
        **_STAGE_FIELDS,
        "stage_name": _text("Stage Info/Stage Name"),
        "submit_ms": Field("bigint", "Stage Info/Submission Time"),
        "complete_ms": Field("bigint", "Stage Info/Completion Time"),
        "failed": _text("Stage Info/Failure Reason", value="{0} IS NOT NULL"),
        "parent_ids": _int_array_field("Stage Info/Parent IDs", detail=True),
        "planned_tasks": Field("bigint", "Stage Info/Number of Tasks", detail=True),
    },
    required=("stage_id", "submit_ms", "complete_ms"),
    identity=("stage_id", "attempt"),
    last_wins=True,
)
TASK_START = EventKind(
    "TaskStart", _TASK_LAUNCH_FIELDS, required=("task_id",), identity=("task_id",)
)
TASK_END = EventKind(
    "TaskEnd",
    {
        **_TASK_LAUNCH_FIELDS,
        "finish_ms": Field("bigint", "Task Info/Finish Time"),
        "failed": Field("boolean", "Task Info/Failed", value=_OR_FALSE),
        "deserialize_ms": Field("bigint", "Task Metrics/Executor Deserialize Time"),
        "run_ms": Field("bigint", "Task Metrics/Executor Run Time"),
        "serialize_ms": Field("bigint", "Task Metrics/Result Serialization Time"),
        "fetch_wait_ms": Field(
            "bigint", "Task Metrics/Shuffle Read Metrics/Fetch Wait Time"
        ),
        "shuffle_write_ns": Field(
            "bigint", "Task Metrics/Shuffle Write Metrics/Shuffle Write Time"
        ),
        # Spark logs the start timestamp of the result fetch, or 0 if there was no fetch.
        "getting_result_ms": Field(
            "bigint",
            "Task Info/Getting Result Time",
            "Task Info/Finish Time",
            value="IF({0} > 0, {1} - {0}, NULL)",
        ),
        "host": _text("Task Info/Host", detail=True),
        "locality": _text("Task Info/Locality", detail=True),
        "reason": _text("Task End Reason/Reason", detail=True),
        "killed": Field("boolean", "Task Info/Killed", value=_OR_FALSE, detail=True),
        "speculative": Field(
            "boolean", "Task Info/Speculative", value=_OR_FALSE, detail=True
        ),
        "partition_index": Field("bigint", "Task Info/Index", detail=True),
        "gc_ms": Field("bigint", "Task Metrics/JVM GC Time", detail=True),
        "cpu_ns": Field("bigint", "Task Metrics/Executor CPU Time", detail=True),
        "spilled_bytes": Field(
            "bigint", "Task Metrics/Disk Bytes Spilled", detail=True
        ),
        "result_bytes": Field("bigint", "Task Metrics/Result Size", detail=True),
        "bytes_read": Field(
            "bigint",
            "Task Metrics/Input Metrics/Bytes Read",
            "Task Metrics/Shuffle Read Metrics/Remote Bytes Read",
            "Task Metrics/Shuffle Read Metrics/Local Bytes Read",
            value="coalesce({0}, 0) + coalesce({1}, 0) + coalesce({2}, 0)",
            detail=True,
        ),
        "accumulables": Field(
            _ACCUMULABLES_DDL,
            "Task Info/Accumulables",
            value=_VALID_ACCUMULABLES_SQL,
            detail=True,
        ),
    },
    required=("task_id", "stage_id", "executor_id", "launch_ms", "finish_ms"),
    identity=("task_id",),
)

# Matches every event, including unknown types. Only the last event per run is kept, which
# records that the run exists and serves as the high-water mark of its log.
LAST_EVENT = EventKind("LastEvent", last_wins=True)

APPLICATION_KINDS = (APPLICATION_START, APPLICATION_END)
EXECUTOR_KINDS = (EXECUTOR_ADDED, EXECUTOR_REMOVED)
JOB_KINDS = (JOB_START, JOB_END)
TASK_AND_STAGE_KINDS = (TASK_END, STAGE_COMPLETED)
PROFILED_KINDS = (
    *TASK_AND_STAGE_KINDS,
    *APPLICATION_KINDS,
    *EXECUTOR_KINDS,
    *JOB_KINDS,
    LAST_EVENT,
)

# Detail fields needed for the tracked timer, and therefore for a task's full set of buckets.
TIMER_FIELDS = ("accumulables",)
