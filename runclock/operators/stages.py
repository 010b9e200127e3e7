"""Build the stage table and enrich it with the settings that apply to each stage."""

from dataclasses import replace

from pyspark.sql import DataFrame

from runclock.functions.event_kinds import STAGE_COMPLETED
from runclock.functions.expressions import call_site, with_sql_columns, named
from runclock.keys import RUN_KEY
from runclock.operators.decode import decode_events
from runclock.sources.settings import Settings


def extract_stage_names(lines: DataFrame) -> DataFrame:
    """Return each run's distinct stage names and call sites, to help users write phase rules."""
    named_stage_kind = replace(STAGE_COMPLETED, required=("stage_name",))
    completion_counts = (
        decode_events(lines, [named_stage_kind], details=())
        .groupBy("run_id", "stage_name")
        .agg(*named(completions="count(DISTINCT line_no)"))
    )
    return completion_counts.select(
        "run_id", "stage_name", *named(call_site=call_site("stage_name")), "completions"
    )


def describe_stages(completion_events: DataFrame) -> DataFrame:
    """Add ``call_site`` and ``duration_ms``, and replace null stage names with empty strings."""
    return with_sql_columns(
        with_sql_columns(completion_events, stage_name="coalesce(stage_name, '')"),
        call_site=call_site("stage_name"),
        duration_ms="complete_ms - submit_ms",
    )


def with_registry(df: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Add each run's ``algo`` and ``nodes``. Use a left join to keep unregistered runs."""
    return df.join(runs.select("run_id", "algo", "nodes"), RUN_KEY, how)


def assign_phases(stages: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each stage's compute time by adding ``phase``, ``mapped`` and ``rule_stage_id``.

    A stage-specific rule takes precedence over the call site's general rule. If neither matches,
    the phase defaults to the call site.
    """
    stage_rules = rules.selectExpr(
        "algo", "call_site", "stage_id", "bucket AS _specific"
    )
    call_site_rules = rules.filter("stage_id IS NULL").selectExpr(
        "algo", "call_site", "bucket AS _general"
    )
    stages_with_rules = stages.join(
        stage_rules, ["algo", "call_site", "stage_id"], "left"
    ).join(call_site_rules, ["algo", "call_site"], "left")
    return with_sql_columns(
        stages_with_rules,
        phase="coalesce(_specific, _general, call_site)",
        mapped="coalesce(_specific, _general) IS NOT NULL",
        rule_stage_id="IF(_specific IS NOT NULL, stage_id, NULL)",
    ).drop("_specific", "_general")


def mark_excluded(stages: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add an ``excluded`` flag for stages whose tasks are omitted from the profile."""
    excluded_stages = exclusions.selectExpr(
        "algo", "stage_id", "true AS excluded"
    ).distinct()
    return with_sql_columns(
        stages.join(excluded_stages, ["algo", "stage_id"], "left"),
        excluded="excluded IS NOT NULL",
    )


def apply_settings(stages: DataFrame, settings: Settings) -> DataFrame:
    """Add the algorithm, phase, exclusion flag and tracked timer, so tasks need only one join."""
    stages = with_registry(stages, settings.runs, "left")
    stages = assign_phases(stages, settings.phase_rules)
    stages = mark_excluded(stages, settings.excluded_stages)
    timers = settings.accumulables.selectExpr(
        "algo", "accum_name AS timer_name", "bucket AS timer_bucket"
    )
    return stages.join(timers, "algo", "left")
