"""Predict task run time and straggler risk from earlier runs.

Both are linear models over hashed features. Hashing needs no vocabulary of hosts or stage names,
so the model has a fixed size and handles unseen or null inputs. Numeric features are rounded, and
tasks with identical features are aggregated into one weighted example. The tasks are thus scanned
once, regardless of the number of optimizer iterations.

Each model is saved to ``model_path``, and the held-out runs are scored with the copy that is loaded
from there.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import Classifier, LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY, TASK_KEY
from runclock.models.holdout import split_runs
from runclock.operators.runs import task_counts
from runclock.operators.skew import join_skewed_groups
from runclock.operators.stragglers import IS_STRAGGLER, get_median_duration_tasks
from runclock.profile import Profile
from runclock.sources.scratch import materialize

NUM_HASH_FEATURES = 1 << 16
MAX_ITERATIONS = 30
# Cap predictions at e^25 ms (about two years) to bound extrapolation.
MAX_LOG_MS = 25

_PLACEMENT_FEATURES = {
    "algo": "algo",
    "stage_name": "stage_name",
    # The operation and line number still identify a stage after its source file was renamed.
    "step": "concat_ws('|', algo, substring_index(stage_name, ' ', 1),"
    " substring_index(stage_name, ':', -1))",
    "host": "host",
    "locality": "locality",
}
_LOG_TASKS = "rint(ln(tasks) * 10) / 10"
# Run time scales with bytes read or, if nothing is read, with the task's share of its stage.
_TIME_FEATURES = {
    **_PLACEMENT_FEATURES,
    "reads": "bytes_read > 0",
    "log_size": "IF(bytes_read > 0, rint(ln(bytes_read / 1e7) * 10) / 10, 0)",
    "log_tasks": _LOG_TASKS,
    "log_tasks_in_memory": f"IF(bytes_read > 0, 0, {_LOG_TASKS})",
}
_RISK_FEATURES = {
    **_PLACEMENT_FEATURES,
    "speculative": "speculative",
    "log_start_delay": "rint(log1p(greatest(launch_ms - submit_ms, 0)))",
}


def predict_task_times(profile: Profile, model_path: str) -> DataFrame:
    """Return ``predicted_ms`` and the actual ``run_ms`` for the counted tasks of held-out runs.

    Features cover the task's stage, placement and bytes read, and exclude its timing metrics.
    """
    stages = task_counts(profile).select(
        *STAGE_ATTEMPT_KEY, "algo", "stage_name", "tasks"
    )
    tasks = _join_stage_features(profile, stages).filter("run_ms >= 0")
    examples = tasks.select(
        *TASK_KEY, "run_ms", "held_out", *named(label="log1p(run_ms)", **_TIME_FEATURES)
    )
    estimator = LinearRegression(
        solver="l-bfgs", regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    scored, is_fitted = _fit_and_score(
        examples, list(_TIME_FEATURES), estimator, model_path
    )
    predicted_ms_sql = (
        f"expm1(least(greatest(prediction, 0), {MAX_LOG_MS}))" if is_fitted else "0d"
    )
    return scored.select(*TASK_KEY, "run_ms", *named(predicted_ms=predicted_ms_sql))


def predict_straggler_risk(profile: Profile, model_path: str) -> DataFrame:
    """Return the straggler ``risk`` and the actual label for the counted tasks of held-out runs.

    Features are limited to what is known at task launch.
    """
    stages = get_median_duration_tasks(profile).select(
        *STAGE_ATTEMPT_KEY, "algo", "stage_name", "submit_ms", "typical_ms"
    )
    examples = with_sql_columns(
        _join_stage_features(profile, stages), straggler=IS_STRAGGLER
    ).select(
        *TASK_KEY,
        "straggler",
        "held_out",
        *named(label="double(straggler)", **_RISK_FEATURES),
    )
    estimator = LogisticRegression(
        family="binomial", regParam=3e-3, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    scored, is_fitted = _fit_and_score(
        examples, list(_RISK_FEATURES), estimator, model_path
    )
    if not is_fitted:
        return scored.select(*TASK_KEY, "straggler", *named(risk="0d"))
    return scored.select(
        *TASK_KEY, "straggler", vector_to_array("probability")[1].alias("risk")
    )


def _join_stage_features(profile: Profile, stages: DataFrame) -> DataFrame:
    """Join tasks to the columns of ``stages`` and to their run's ``held_out`` flag."""
    stage_features = materialize(
        join_skewed_groups(stages, split_runs(profile.log), RUN_KEY), "stages"
    )
    return join_skewed_groups(profile.measured_tasks, stage_features, STAGE_ATTEMPT_KEY)


def _fit_and_score(
    examples: DataFrame,
    feature_cols: list[str],
    estimator: LinearRegression | LogisticRegression,
    model_path: str,
) -> tuple[DataFrame, bool]:
    """Return (held-out examples, is_fitted). Without training data, the examples are unscored."""
    # Least squares needs only the mean label per feature combination; classifiers need each class.
    group_cols = (
        [*feature_cols, "label"] if isinstance(estimator, Classifier) else feature_cols
    )
    grouped = examples.filter("NOT held_out").groupBy(*group_cols)
    training = materialize(
        grouped.agg(*named(target="avg(label)", weight="count(*)")), "training"
    )
    held_out = examples.filter("held_out")
    if training.isEmpty():
        return held_out, False
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    weighted_estimator = estimator.setLabelCol("target").setWeightCol("weight")
    # Each iteration runs one task per partition, so rebalance to avoid many small partitions.
    Pipeline(stages=[hasher, weighted_estimator]).fit(training.hint("rebalance")).save(
        model_path
    )
    return PipelineModel.load(model_path).transform(held_out), True
