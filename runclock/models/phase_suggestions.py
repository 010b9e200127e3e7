"""Suggest phases for stages that no rule matches, based on their metrics rather than their names.

The classifier is naive Bayes, one per algorithm. Training is a single aggregation and scoring a
join of each stage with its own algorithm's few phases, so all algorithms are handled at once.
"""

from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY
from runclock.models.holdout import split_runs
from runclock.operators.skew import join_skewed_groups
from runclock.profile import Profile
from runclock.sources.scratch import materialize

# Features are modeled as Student's t, whose heavy tails keep a single outlier from dominating.
DEGREES_OF_FREEDOM = 4
# Each phase is smoothed with one pseudo-observation of this variance, so rare phases don't overfit.
PRIOR_VARIANCE = 0.25
MIN_VARIANCE = 0.0025


def _non_negative_sum_sql(column: str) -> str:
    return f"sum(double(greatest({column}, 0)))"


_TOTAL_RUN_MS_SQL = f"(1 + {_non_negative_sum_sql('run_ms')})"
_FEATURE_EXPRS = {
    "place": "greatest(stage_id, 0)",
    "work": _non_negative_sum_sql("run_ms"),
    "work_per_task": f"{_non_negative_sum_sql('run_ms')} / count(*)",
    "volume": _non_negative_sum_sql("bytes_read"),
    "read_rate": f"{_non_negative_sum_sql('bytes_read')} / {_TOTAL_RUN_MS_SQL}",
    "writing": f"{_non_negative_sum_sql('shuffle_write_ns')} / 1e3 / {_TOTAL_RUN_MS_SQL}",
    "fetching": f"{_non_negative_sum_sql('fetch_wait_ms')} * 1e3 / {_TOTAL_RUN_MS_SQL}",
    "serializing": f"{_non_negative_sum_sql('serialize_ms')} / count(*)",
    "returning": f"{_non_negative_sum_sql('getting_result_ms')} / count(*)",
}


def suggest_phases(profile: Profile) -> DataFrame:
    """Predict a ``suggested_phase`` for every unmapped stage and for the stages of held-out runs.

    Held-out stages have a ``known_phase`` for measuring accuracy. Only stages with counted tasks
    are scored, and only for algorithms that have mapped stages to train on.
    """
    features = profile.measured_tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *named(**{name: f"log1p({expr})" for name, expr in _FEATURE_EXPRS.items()})
    )
    stage_features = (
        profile.included_stages.filter("algo IS NOT NULL")
        .selectExpr(
            *STAGE_ATTEMPT_KEY,
            "algo",
            "call_site",
            "IF(mapped, phase, NULL) AS known_phase",
        )
        .join(features, STAGE_ATTEMPT_KEY)
    )
    stages = materialize(
        join_skewed_groups(stage_features, split_runs(profile.log), RUN_KEY, "left"),
        "stages",
    )
    phase_model = _fit_phase_model(
        stages.filter("known_phase IS NOT NULL AND NOT held_out")
    )
    stages_to_score = stages.filter("known_phase IS NULL OR held_out")
    neg_log_likelihood_sql = " + ".join(
        f"ln({name}_variance) / 2 + {(DEGREES_OF_FREEDOM + 1) / 2}d"
        f" * log1p(pow({name} - {name}_mean, 2) / {name}_variance / {DEGREES_OF_FREEDOM})"
        for name in _FEATURE_EXPRS
    )
    return (
        with_sql_columns(
            join_skewed_groups(stages_to_score, phase_model, ["algo"]),
            surprise=f"{neg_log_likelihood_sql} - ln(examples)",
        )
        .groupBy(*STAGE_ATTEMPT_KEY, "algo", "call_site", "known_phase")
        .agg(*named(suggested_phase="min_by(phase, struct(surprise, phase))"))
    )


def _fit_phase_model(training: DataFrame) -> DataFrame:
    moments = {"examples": "count(*)"}
    for name in _FEATURE_EXPRS:
        moments[f"{name}_mean"] = f"avg({name})"
        moments[f"{name}_variance"] = (
            f"(var_pop({name}) * count(*) + {PRIOR_VARIANCE}) / (count(*) + 1) + {MIN_VARIANCE}"
        )
    labelled = training.withColumnRenamed("known_phase", "phase")
    return labelled.groupBy("algo", "phase").agg(*named(**moments))


def propose_phase_rules(suggestions: DataFrame) -> DataFrame:
    """Return one ``phase_rules`` row per unmapped call site, using its most frequent suggestion."""
    votes = (
        suggestions.filter("known_phase IS NULL")
        .groupBy("algo", "call_site", "suggested_phase")
        .agg(*named(votes="count(*)"))
    )
    return votes.groupBy("algo", "call_site").agg(
        *named(
            stage_id="bigint(NULL)",
            bucket="min_by(suggested_phase, struct(-votes, suggested_phase))",
        )
    )
