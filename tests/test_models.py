"""Test models against brute-force solutions, injected effects and held-out runs."""

import numpy as np
import pandas as pd
import pytest

from runclock import EventLog, Profile
from runclock.functions.event_kinds import TASK_END
from runclock.keys import STAGE_ATTEMPT_KEY, TASK_KEY
from runclock.models import anomalies, task_models
from runclock.models.similar_runs import similar_runs
from runclock.models.stage_clusters import SHARE_COLUMNS
from runclock.plans import models
from runclock.sources.tables import SCHEMAS, create_literal_table
from tests.compare import run_reference_sql

BOUNDS_SCHEMA = "run_id string, start_ms bigint, end_ms bigint"
BREAKDOWN_SCHEMA = "run_id string, bucket string, seconds double"


def _train_test_split(folder: str) -> tuple[list[str], list[str]]:
    runs = run_reference_sql(folder, "app_bounds").dropna(subset="start_ms")
    run_ids = list(runs.sort_values(["start_ms", "run_id"])["run_id"])
    split_index = len(run_ids) - len(run_ids) // 4
    return run_ids[:split_index], run_ids[split_index:]


def _keys(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(pdf[columns].itertuples(index=False, name=None))


@pytest.mark.parametrize("tables", ["sample_tables", "messy_tables"])
def test_host_effects_match_closed_form_ridge_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tasks = (
        run_reference_sql(folder, "counted_tasks")
        .dropna(subset="host")
        .query("run_ms > 0")
    )
    stage_index = tasks.groupby(STAGE_ATTEMPT_KEY).ngroup()
    host_dummies = pd.get_dummies(tasks["host"], dtype=float)
    centered = (
        host_dummies - host_dummies.groupby(stage_index).transform("mean")
    ).to_numpy()
    log_ms = np.log(tasks["run_ms"].to_numpy(float))
    coefficients = np.linalg.solve(
        centered.T @ centered + np.eye(host_dummies.shape[1]), centered.T @ log_ms
    )
    result = (
        models.host_effects(spark, folder).toPandas().set_index("host").sort_index()
    )
    assert list(result.index) == list(host_dummies.columns)
    assert list(result["tasks"]) == list(host_dummies.sum())
    assert list(result["stages"]) == list(stage_index.groupby(tasks["host"]).nunique())
    assert list(result["slowdown"]) == pytest.approx(np.exp(coefficients), rel=0.01)


def _assert_nearest_neighbors(
    result: pd.DataFrame, breakdown: pd.DataFrame, tolerance: float
) -> None:
    vectors = breakdown.pivot(
        index="run_id", columns="bucket", values="seconds"
    ).fillna(0)
    vectors = vectors[(vectors != 0).any(axis=1)]
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosine_matrix = unit_vectors @ unit_vectors.T
    assert set(result["run_id"]) == set(vectors.index)
    for run_id, rows in result.sort_values("place").groupby("run_id"):
        similarities = cosine_matrix[run_id].drop(run_id)
        top_k = similarities.nlargest(5)
        assert list(rows["place"]) == list(range(1, len(top_k) + 1))
        assert (
            rows["neighbor_run_id"].is_unique
            and rows["similarity"].is_monotonic_decreasing
        )
        assert list(rows["similarity"]) == pytest.approx(
            list(similarities[rows["neighbor_run_id"]])
        )
        assert rows["similarity"].min() >= top_k.min() - tolerance - 1e-9


def test_similar_runs_match_brute_force_on_sample_data(spark, sample_tables):
    result = models.similar_runs(spark, sample_tables).toPandas()
    _assert_nearest_neighbors(
        result, run_reference_sql(sample_tables, "runtime_breakdown"), 1e-4
    )


@pytest.mark.parametrize(("runs", "tolerance"), [(3, 0.0), (400, 0.0), (400, 0.01)])
def test_similar_runs_across_many_small_chunks(spark, runs, tolerance):
    rng = np.random.default_rng(0)
    rows = [
        (f"run-{run}", f"bucket-{bucket}", float(rng.normal(2, 2)))
        for run in range(runs)
        for bucket in rng.choice(4, 3, replace=False) + 3 * (run % 30)
    ]
    rows += [(f"copy-{run}", "bucket-0", 1.0 + run) for run in range(runs // 2)]
    rows += [("all zero", "bucket-0", 0.0), ("loner", "its own", 5.0)]
    breakdown = create_literal_table(spark, rows, BREAKDOWN_SCHEMA)
    result = similar_runs(breakdown, tolerance=tolerance, chunk_runs=64).toPandas()
    _assert_nearest_neighbors(result, breakdown.toPandas(), tolerance)


def test_task_time_model_outperforms_mean_baseline_on_held_out_runs(
    spark, sample_tables
):
    train_run_ids, test_run_ids = _train_test_split(sample_tables)
    tasks = run_reference_sql(sample_tables, "counted_tasks").query("run_ms >= 0")
    result = models.task_time_model(spark, sample_tables).toPandas()
    columns = [*TASK_KEY, "run_ms"]
    assert _keys(result, columns) == _keys(
        tasks[tasks["run_id"].isin(test_run_ids)], columns
    )
    actual_log_ms = np.log1p(result["run_ms"])
    train_mean = np.log1p(tasks[tasks["run_id"].isin(train_run_ids)]["run_ms"]).mean()
    mae = (actual_log_ms - np.log1p(result["predicted_ms"])).abs().mean()
    assert mae < 0.4 * (actual_log_ms - train_mean).abs().mean()


def test_predictions_are_finite_and_ignore_held_out_times(
    messy_tables, messy_profile, tmp_path
):
    tables = dict(messy_profile.log.tables)
    tasks = tables[TASK_END]
    slowdown_factor = 1 + 9 * tasks["run_id"].isin(
        _train_test_split(messy_tables)[1]
    ).cast("int")
    tables[TASK_END] = tasks.withColumn("run_ms", tasks["run_ms"] * slowdown_factor)
    before, after = (
        task_models.predict_task_times(profile, str(tmp_path / name))
        .toPandas()
        .sort_values(TASK_KEY)
        for name, profile in [
            ("before", messy_profile),
            ("after", Profile(EventLog(tables), messy_profile.settings)),
        ]
    )
    assert (tmp_path / "before" / "metadata").is_dir()
    assert after["run_ms"].sum() == 10 * before["run_ms"].sum() > 0
    assert list(after["predicted_ms"]) == pytest.approx(
        list(before["predicted_ms"]), rel=1e-4
    )
    assert before["predicted_ms"].between(0, 1e12).all()


def test_straggler_risk_auc_exceeds_threshold_on_held_out_runs(spark, sample_tables):
    tasks = run_reference_sql(sample_tables, "tasks_against_typical")
    held_out_tasks = tasks[tasks["run_id"].isin(_train_test_split(sample_tables)[1])]
    result = models.straggler_risk(spark, sample_tables).toPandas()
    assert _keys(result, [*TASK_KEY, "straggler"]) == _keys(
        held_out_tasks, [*TASK_KEY, "straggler"]
    )
    assert result["risk"].between(0, 1).all()
    num_positives = result["straggler"].sum()
    num_negatives = (~result["straggler"]).sum()
    mann_whitney_u = (
        result["risk"].rank()[result["straggler"]].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert mann_whitney_u / num_positives / num_negatives > 0.75


def test_stage_clusters_are_compact_and_ordered_by_compute_share(spark, sample_tables):
    result = (
        models.stage_profile_clusters(spark, sample_tables)
        .toPandas()
        .sort_values(STAGE_ATTEMPT_KEY)
    )
    tasks = run_reference_sql(sample_tables, "counted_tasks").query("stage_ms > 0")
    wait_shares = (
        (tasks["end_wait_ms"] / tasks["stage_ms"])
        .groupby([tasks[key] for key in STAGE_ATTEMPT_KEY])
        .mean()
    )
    assert list(result["wait_share"]) == pytest.approx(list(wait_shares))
    points = result[SHARE_COLUMNS].to_numpy()
    centroids = result.groupby("cluster_id")[SHARE_COLUMNS].mean()
    assert points.sum(axis=1) == pytest.approx(1)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids["compute_share"].is_monotonic_decreasing
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result["cluster_id"]).mean() > 0.95
    assert (
        squared_distances.min(axis=1).sum()
        < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_suggest_phases_predicts_known_phases_and_proposes_rules(
    spark, sample_tables, tmp_path
):
    result = models.suggest_phases(
        spark, sample_tables, str(tmp_path / "rules")
    ).toPandas()
    train_run_ids, test_run_ids = _train_test_split(sample_tables)
    stages = run_reference_sql(sample_tables, "assign_phase").merge(
        run_reference_sql(sample_tables, "task_counts")
    )
    train = stages[stages["mapped"] & stages["run_id"].isin(train_run_ids)]
    to_score = stages[~stages["mapped"] | stages["run_id"].isin(test_run_ids)]
    assert _keys(result, STAGE_ATTEMPT_KEY) == _keys(
        to_score[to_score["algo"].isin(train["algo"])], STAGE_ATTEMPT_KEY
    )
    assert set(_keys(result, ["algo", "suggested_phase"])) <= set(
        _keys(train, ["algo", "phase"])
    )
    labeled = result.dropna(subset="known_phase")
    assert (labeled["known_phase"] == labeled["suggested_phase"]).mean() > 0.9
    rules = spark.read.parquet(str(tmp_path / "rules"))
    assert (
        rules.schema == create_literal_table(spark, [], SCHEMAS["phase_rules"]).schema
    )
    unmapped = result[result["known_phase"].isna()].merge(stages)[["algo", "call_site"]]
    call_site_key = ["algo", "call_site"]
    assert _keys(rules.toPandas(), call_site_key) == _keys(
        unmapped.drop_duplicates(), call_site_key
    )


def test_injected_anomalies_rank_first_even_if_normal_at_other_node_counts(spark):
    rng = np.random.default_rng(1)
    nodes_by_run = {f"run-{run_index}": 2 ** (run_index % 6) for run_index in range(60)}
    seconds = {
        (run_id, bucket): float(typical_s * rng.lognormal(0, 0.05))
        for run_id, nodes in nodes_by_run.items()
        for bucket, typical_s in [
            ("Driver Compute Time", 10),
            ("Solve", 640 / nodes),
            ("Delay", nodes),
        ]
    }
    seconds["run-5", "Solve"] *= 8
    seconds["run-8", "Spill"] = 300.0
    del seconds["run-10", "Delay"]
    registry = [
        (run_id, "a", nodes, "")
        for run_id, nodes in {**nodes_by_run, "run-2": None}.items()
    ]
    result = anomalies.anomalous_runs(
        create_literal_table(
            spark, [(*key, value) for key, value in seconds.items()], BREAKDOWN_SCHEMA
        ),
        create_literal_table(spark, registry, SCHEMAS["runs"]),
        create_literal_table(
            spark, [(run_id, 0, 1) for run_id in nodes_by_run], BOUNDS_SCHEMA
        ),
    ).collect()
    assert sorted(row.place for row in result) == list(range(1, 61))
    top_anomalies = {row.run_id: row for row in result if row.place <= 3}
    top_buckets = {run_id: row.top_bucket for run_id, row in top_anomalies.items()}
    assert top_buckets == {"run-5": "Solve", "run-8": "Spill", "run-10": "Delay"}
    assert top_anomalies["run-5"].expected_s == pytest.approx(20, rel=0.1)


@pytest.mark.parametrize(
    "name", ["straggler_risk", "stage_profile_clusters", "anomalous_runs"]
)
def test_model_outputs_are_non_null_on_messy_logs(spark, messy_tables, name):
    result = getattr(models, name)(spark, messy_tables).drop("nodes").toPandas()
    assert len(result) > 0 and result.notna().all(axis=None)
