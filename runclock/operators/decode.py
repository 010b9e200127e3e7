"""Parse raw log lines into typed events.

Each line is parsed once, in the JVM, against a single schema containing only the requested fields.
``classify_lines``, ``decode_lines`` and ``decode_events`` are stateless row-level transformations,
so they also work on streaming DataFrames.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

from runclock.functions.event_kinds import EVENT_PREFIX, LAST_EVENT, EventKind, Field
from runclock.functions.expressions import with_sql_columns, with_sql_columns_once

DEDUP_KEY = ["run_id", "kind", "subject", "subject_attempt"]
PRECEDENCE_COLUMNS = ["subject", "subject_attempt", "precedence"]

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'doubtful')"
)


def _select_fields(
    kind: EventKind, details: Collection[str] | None
) -> dict[str, Field]:
    return {
        column: field
        for column, field in kind.fields.items()
        if details is None or not field.detail or column in details
    }


def _build_json_schema(fields: Iterable[Field]) -> str:
    """Build the DDL string for a nested struct containing all of ``fields``."""
    schema_tree = {"Event": "variant"}
    for field in fields:
        for *parents, leaf in field.paths:
            node = schema_tree
            for key in parents:
                node = node.setdefault(key, {})
            node[leaf] = field.json_type

    def to_ddl(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return (
            "struct<" + ", ".join(f"`{key}`: {to_ddl(node[key])}" for key in node) + ">"
        )

    return to_ddl(schema_tree)


def _parse_json_lines(lines: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add ``status``, ``event``, the parsed ``_json`` struct and the corrupt-record flag ``_doubtful``."""
    # from_json ignores anything after the first JSON value. Wrapping the line in an outer object
    # detects both trailing text and truncation: the parser never reaches the wrapper's last field.
    wrapped_sql = """concat('{"items":[', line, '],"whole":true}')"""
    schema = (
        f"items array<{_build_json_schema(fields)}>, whole boolean, doubtful string"
    )
    # from_json tolerates a field with a type mismatch, as intended, but this also hides invalid
    # syntax inside that field. Revalidate the few lines that it flags as corrupt records.
    is_event_sql = (
        "_parsed.whole AND size(_parsed.items) = 1"
        " AND (_parsed.doubtful IS NULL OR json_object_keys(_parsed.doubtful) IS NOT NULL)"
        " AND schema_of_variant(get(_parsed.items, 0).Event) = 'STRING'"
    )
    parsed = with_sql_columns_once(
        with_sql_columns_once(
            lines,
            _parsed=f"from_json({wrapped_sql}, '{schema}', {_STRICT_JSON_OPTIONS})",
        ),
        _json="get(_parsed.items, 0)",
        _doubtful="_parsed.doubtful IS NOT NULL",
        event=f"IF({is_event_sql}, CAST(get(_parsed.items, 0).Event AS STRING), NULL)",
    )
    return with_sql_columns(
        parsed.drop("_parsed"),
        status=r"""CASE WHEN event IS NOT NULL THEN 'event'
                        WHEN line RLIKE r'[^ \t]' THEN 'malformed'
                        ELSE 'blank' END""",
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('event', 'blank' or 'malformed') and the ``event`` name to every line.

    An event is one complete JSON object whose top-level ``Event`` is a string.
    """
    return _parse_json_lines(lines, []).drop("_json", "_doubtful")


def decode_lines(
    lines: DataFrame, kinds: Sequence[EventKind], details: Collection[str] | None = None
) -> DataFrame:
    """Classify every line and add ``kind`` and the typed columns of the given kinds.

    No lines are dropped; ``kind`` is null for lines that match no requested kind. Fields that are
    missing or have the wrong type are null. ``details`` lists the optional columns to decode and
    defaults to all of them.
    """
    fields_by_kind = {
        kind.name: _select_fields(kind, details) for kind in kinds if kind != LAST_EVENT
    }
    cases: dict[str, list[str]] = {"kind": ["WHEN NULL THEN string(NULL)"]}
    for name, fields in fields_by_kind.items():
        cases["kind"].append(f"WHEN '{EVENT_PREFIX}{name}' THEN '{name}'")
        for column, field in fields.items():
            source_cols = (
                "_json." + ".".join(f"`{key}`" for key in path) for path in field.paths
            )
            cases.setdefault(column, []).append(
                f"WHEN '{EVENT_PREFIX}{name}' THEN {field.value.format(*source_cols)}"
            )
    parsed = _parse_json_lines(
        lines,
        [field for fields in fields_by_kind.values() for field in fields.values()],
    )
    columns = {
        column: f"CASE event {' '.join(when_clauses)} END"
        for column, when_clauses in cases.items()
    }
    return with_sql_columns_once(parsed, **columns).drop("_json", "_doubtful")


def filter_valid_events(decoded: DataFrame, kinds: Sequence[EventKind]) -> DataFrame:
    """Keep the decoded lines that match one of ``kinds`` and have that kind's required fields."""
    is_valid_sql = " OR ".join(
        " AND ".join(
            [
                f"kind = '{kind.name}'",
                *(f"{name} IS NOT NULL" for name in kind.required),
            ]
        )
        for kind in kinds
    )
    if LAST_EVENT not in kinds:
        return decoded.filter(is_valid_sql)
    kinds_sql = f"stack(2, IF({is_valid_sql}, kind, NULL), '{LAST_EVENT.name}')"
    return with_sql_columns(decoded.filter("event IS NOT NULL"), kind=kinds_sql).filter(
        "kind IS NOT NULL"
    )


def _kind_prefilter_sql(kinds: Sequence[EventKind]) -> str:
    """Return a SQL substring predicate that filters out most lines of other kinds before parsing.

    It matches any line that contains one of the kind names, or a Unicode escape that could encode
    one. False positives are harmless because the parser determines the actual kind.
    """
    substrings = [f"'{EVENT_PREFIX}{kind.name}'" for kind in kinds] + [r"r'\u00'"]
    return " OR ".join(f"contains(line, {substring})" for substring in substrings)


def decode_events(
    lines: DataFrame,
    kinds: Sequence[EventKind],
    details: Collection[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the valid events of the given kinds, including duplicates.

    The output has ``run_id``, ``line_no``, ``kind``, the kind-specific columns, and the input
    columns listed in ``keep``.
    """
    lines = lines.select(*dict.fromkeys(["run_id", "line_no", "line", *keep]))
    if LAST_EVENT not in kinds:
        lines = lines.filter(_kind_prefilter_sql(kinds))
    events = filter_valid_events(decode_lines(lines, kinds, details), kinds)
    return events.drop(
        *(name for name in ("line", "status", "event") if name not in keep)
    )


def with_precedence(events: DataFrame, kinds: Sequence[EventKind]) -> DataFrame:
    """Add the deduplication columns ``subject``, ``subject_attempt`` and ``precedence``.

    The subject columns identify the entity that an event describes within its run and kind. Among
    events with the same subject, deduplication keeps the one with the lowest ``precedence`` value.
    """

    def key_part_sql(index: int) -> str:
        cases = " ".join(
            f"WHEN '{kind.name}' THEN {(*kind.identity, '0', '0')[index]}"
            for kind in kinds
        )
        return f"bigint(CASE kind {cases} END)"

    keep_last_sql = " OR ".join(
        f"kind = '{kind.name}'" for kind in kinds if kind.last_wins
    )
    return with_sql_columns(
        events,
        subject=key_part_sql(0),
        subject_attempt=key_part_sql(1),
        precedence=f"IF({keep_last_sql or 'false'}, ~line_no, line_no)",
    )


def deduplicate_events(events: DataFrame, kinds: Sequence[EventKind]) -> DataFrame:
    """Keep one event per task, stage attempt and application start or end, dropping redelivered lines.

    All kinds share one shuffle. Its key includes the task or stage, so large runs do not cause
    skew. Spark also applies the top-1 filter map-side, so heavily duplicated events are reduced
    before the shuffle.
    """
    # Numeric columns come first in the key to keep the sort cheap. The sort also clusters each run's
    # events in order, which makes the stored tables smaller and faster to aggregate.
    partition_key = "xxhash64(run_id, kind), subject, subject_attempt, run_id, kind"
    ranked = with_sql_columns(
        with_precedence(events, kinds),
        _place=f"row_number() OVER (PARTITION BY {partition_key} ORDER BY precedence)",
    )
    return ranked.filter("_place = 1").drop("_place", *PRECEDENCE_COLUMNS)
