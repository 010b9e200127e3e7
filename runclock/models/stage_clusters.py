"""Cluster the stages of all runs by their time breakdown."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from runclock.functions.expressions import NS_PER_MS, with_sql_columns, named
from runclock.keys import STAGE_ATTEMPT_KEY
from runclock.sources.scratch import materialize

_COMPUTE_MS = f"compute_ns / {NS_PER_MS}"
_SHARE_EXPRS = {
    "start_share": "start_delay_ms",
    "compute_share": _COMPUTE_MS,
    "overhead_share": f"duration_ms - {_COMPUTE_MS}",
    "wait_share": "end_wait_ms",
}
SHARE_COLUMNS = list(_SHARE_EXPRS)


def compute_stage_shares(counted_tasks: DataFrame) -> DataFrame:
    """Split each stage's duration into four shares that sum to 1, averaged over its tasks."""
    shares = {
        name: f"avg({expr}) / max(stage_ms)" for name, expr in _SHARE_EXPRS.items()
    }
    return (
        counted_tasks.filter("stage_ms > 0")
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(*named(**shares))
    )


def cluster_stages(
    counted_tasks: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return stage shares with a k-means ``cluster_id``. Cluster 0 has the top compute share."""
    shares = materialize(compute_stage_shares(counted_tasks), "shares")
    if shares.isEmpty():
        return with_sql_columns(shares, cluster_id="0")
    features = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        shares
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=2e-3).fit(features)
    compute_shares = [
        centroid[SHARE_COLUMNS.index("compute_share")]
        for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(
        range(len(compute_shares)), key=compute_shares.__getitem__, reverse=True
    )
    cluster_id_sql = f"int(array_position(array({', '.join(map(str, cluster_order))}), prediction) - 1)"
    return model.transform(features).select(
        *shares.columns, *named(cluster_id=cluster_id_sql)
    )
