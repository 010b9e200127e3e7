"""Reports that fit a model to the logs and apply it."""

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.event_kinds import APPLICATION_START, TASK_AND_STAGE_KINDS
from runclock.models import anomalies, phase_suggestions, stage_clusters, task_models
from runclock.models import host_effects as host_model
from runclock.models import similar_runs as run_search
from runclock.operators.breakdown import runtime_breakdown
from runclock.plans.inputs import Source, open_profile, open_runs, report
from runclock.sources.scratch import materialize, new_scratch_path
from runclock.sources.tables import publish

_MODEL_EVENT_KINDS = (*TASK_AND_STAGE_KINDS, APPLICATION_START)


@report
def host_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each host's effect on task duration, controlling for the stages it ran.

    One row per host; a ``slowdown`` of 1.3 means tasks take 30% longer there than on a typical
    host. Unlike a simple average, this does not penalize hosts that ran the expensive stages.
    """
    return host_model.estimate_host_effects(
        open_profile(spark, source, details=["host"])
    )


@report
def similar_runs(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Find each run's nearest neighbours by runtime breakdown.

    Up to ``k`` rows per run, ranked by cosine similarity, which ignores total run time. A fix that
    helped a run's neighbours is likely to help it too.
    """
    return run_search.similar_runs(runtime_breakdown(open_runs(spark, source)), k)


@report
def anomalous_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each algorithm's runs by how anomalous their breakdown is for their cluster size.

    One row per registered run, most anomalous first, with the bucket that deviates most from its
    expected value. Typical runs score about 1.
    """
    profile = open_runs(spark, source)
    breakdown = runtime_breakdown(profile)
    return anomalies.anomalous_runs(
        breakdown, profile.settings.runs, profile.log.bounds
    )


@report
def task_time_model(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Train and save a task run time model, then score the tasks of the latest runs.

    One row per counted task in the holdout set, the latest 25% of runs. A task far above its
    ``predicted_ms`` was slow for a reason other than its input size or placement.
    """
    profile = open_profile(
        spark, source, _MODEL_EVENT_KINDS, ["host", "locality", "bytes_read"]
    )
    return task_models.predict_task_times(
        profile, model_path or new_scratch_path(spark, "model")
    )


@report
def straggler_risk(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Train and save a straggler classifier, then score the tasks of the latest runs.

    One row per counted task in the holdout set, the latest 25% of runs. The model uses only
    features known at launch, so ``risk`` could guide speculative execution.
    """
    profile = open_profile(
        spark, source, _MODEL_EVENT_KINDS, ["host", "locality", "speculative"]
    )
    return task_models.predict_straggler_risk(
        profile, model_path or new_scratch_path(spark, "model")
    )


@report
def stage_profile_clusters(
    spark: SparkSession, source: Source, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the stages of all runs by their time breakdown.

    One row per stage, with start delay, compute, overhead and wait time as fractions of its
    duration. Stages in a cluster tend to need the same tuning; cluster 0 is the most compute-heavy.
    """
    return stage_clusters.cluster_stages(
        open_profile(spark, source).counted_tasks, clusters, seed
    )


@report
def suggest_phases(
    spark: SparkSession, source: Source, rules_path: str | None = None
) -> DataFrame:
    """Suggest a phase for each unmapped stage and write the suggestions as phase rules.

    One row per unmapped stage and per mapped stage of the latest runs; use ``known_phase`` on the
    latter to evaluate the model. Review the rules at ``rules_path`` before adopting them.
    """
    profile = open_profile(spark, source, _MODEL_EVENT_KINDS, ["bytes_read"])
    suggestions = materialize(phase_suggestions.suggest_phases(profile), "suggestions")
    rules = phase_suggestions.propose_phase_rules(suggestions)
    publish(
        rules, rules_path or new_scratch_path(spark, "rules"), ["algo", "call_site"]
    )
    return suggestions.drop("call_site")
