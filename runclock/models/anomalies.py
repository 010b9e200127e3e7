"""Rank runs by how anomalous their breakdown is for their algorithm and cluster size.

The baseline for each common bucket of an algorithm is a power law in the node count. It is fitted
on finished runs, then refitted without outliers so that anomalies do not bias the baseline.
Times are compared on an asinh scale, which is log-like but allows zero and negative seconds.
"""

from pyspark.sql import DataFrame

from runclock.functions.buckets import DRIVER
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY
from runclock.operators.skew import join_skewed_groups, row_number, with_window_columns
from runclock.operators.stages import with_registry
from runclock.sources.scratch import materialize

NUM_REFITS = 2
OUTLIER_DEVIATIONS = 2.5
# Standard deviation floor: differences under about 10% are never anomalous, even in stable buckets.
MIN_SPREAD = 0.1
# A bucket missing from most of an algorithm's runs has a baseline of 0 and this standard deviation.
RARE_BUCKET_SPREAD = 0.5

_BASELINE_KEY = ["algo", "bucket"]
_RUN_COLUMNS = ["run_id", "algo", "nodes", "finished"]


def anomalous_runs(
    breakdown: DataFrame, registry: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Score each registered run and rank it within its algorithm (``place``), most anomalous first.

    ``score`` is the root mean square of the run's per-bucket z-scores against the baseline;
    typical runs score about 1. ``top_bucket`` is the bucket that deviates most, reported with its
    ``seconds``, ``expected_s`` and signed ``deviation``. Runs that are not ``finished`` tend to
    score high simply because their data is incomplete.
    """
    observed = with_sql_columns(
        with_registry(breakdown, registry).join(bounds, RUN_KEY, "left"),
        finished="start_ms IS NOT NULL AND end_ms IS NOT NULL",
    )
    run_buckets = _with_missing_buckets(
        materialize(observed.drop("start_ms", "end_ms"), "breakdown")
    )
    training = run_buckets.filter("common AND finished AND nodes > 0")
    baselines = _fit_baselines(training)
    for _ in range(NUM_REFITS):
        baselines = _fit_baselines(
            _compute_deviations(training, baselines).filter(
                f"abs(deviation) <= {OUTLIER_DEVIATIONS}"
            )
        )
    top_bucket_sql = (
        "struct(bucket AS top_bucket, seconds, sinh(expected) AS expected_s, deviation)"
    )
    scores = (
        _compute_deviations(run_buckets, baselines)
        .groupBy(*_RUN_COLUMNS)
        .agg(
            *named(
                score="round(sqrt(avg(deviation * deviation)), 9)",
                top=f"min_by({top_bucket_sql}, struct(-abs(deviation), bucket))",
            )
        )
    )
    ranked = with_window_columns(
        materialize(scores, "scores"),
        ["algo"],
        ["0 - score", "run_id"],
        place=row_number(),
    )
    return ranked.select(*_RUN_COLUMNS, "place", "score", "top.*")


def _with_missing_buckets(observed: DataFrame) -> DataFrame:
    """Flag buckets present in most runs as ``common``, and fill them with 0 where missing."""
    counts = observed.groupBy(*_BASELINE_KEY).agg(*named(runs="count(*)"))
    common_buckets = with_sql_columns(
        counts, common="2 * runs > max(runs) OVER (PARTITION BY algo)"
    ).filter("common")
    runs = observed.filter(f"bucket = '{DRIVER}'").select(*_RUN_COLUMNS)
    expected = join_skewed_groups(runs, common_buckets.drop("runs"), ["algo"])
    run_buckets = (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy(*_RUN_COLUMNS, "bucket")
        .agg(*named(seconds="coalesce(max(seconds), 0)", common="count(common) > 0"))
    )
    return materialize(
        with_sql_columns(run_buckets, level="asinh(seconds)", size="ln(nodes)"),
        "buckets",
    )


def _fit_baselines(training: DataFrame) -> DataFrame:
    moments = training.groupBy(*_BASELINE_KEY).agg(
        *named(
            mean_level="avg(level)",
            mean_size="avg(size)",
            total_variance="var_pop(level)",
            covariance="covar_pop(level, size)",
            slope="IF(min(size) < max(size), regr_slope(level, size), 0)",
        )
    )
    return materialize(moments, "norms")


def _compute_deviations(run_buckets: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add z-scores, pooling all sizes if size is null. Common buckets with no baseline score 0."""
    fitted_sql = "mean_level + coalesce(slope * (size - mean_size), 0)"
    variance_sql = "total_variance - IF(size IS NULL, 0, slope * covariance)"
    with_baselines = with_sql_columns(
        join_skewed_groups(run_buckets, baselines, _BASELINE_KEY, "left"),
        expected=f"IF(common, coalesce({fitted_sql}, level), 0)",
        spread=f"IF(common, sqrt(greatest({variance_sql}, {MIN_SPREAD**2}d)), {RARE_BUCKET_SPREAD})",
    )
    return with_sql_columns(
        with_baselines, deviation="(level - expected) / spread"
    ).select(*run_buckets.columns, "expected", "deviation")
