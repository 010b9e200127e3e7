"""Estimate how much each host slows tasks down, controlling for the stages it ran.

The model is ln(run time) = stage effect + host effect, by least squares with a unit ridge penalty
on the host effects. Eliminating the stage effects leaves the linear system A h = b over hosts:

    (A h)[host] = h[host] + sum over its tasks of (h[host] - mean of h over the task's stage)
    b[host]     = sum over its tasks of (ln run time - mean ln run time of the task's stage)

The conjugate gradient method solves it in a few passes over the (stage, host) counts. The
host-by-host matrix A is never materialized, and each pass collects only a few sums to the driver.
"""

from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import STAGE_ATTEMPT_KEY
from runclock.operators.skew import join_skewed_groups
from runclock.profile import Profile
from runclock.sources.scratch import materialize


def estimate_host_effects(
    profile: Profile, tolerance: float = 0.01, max_iterations: int = 500
) -> DataFrame:
    """Return each host's ``slowdown`` factor, with its task and stage counts.

    Every row of the inverse of A is non-negative and sums to 1. So once no residual exceeds
    ``tolerance``, no effect is further than that from the optimum: 0.01 means within about 1%.
    """
    stage_host_stats = materialize(
        profile.measured_tasks.filter("host IS NOT NULL AND run_ms > 0")
        .groupBy(*STAGE_ATTEMPT_KEY, "host")
        .agg(*named(tasks="count(*)", log_ms="avg(ln(run_ms))"))
        .join(profile.included_stages, STAGE_ATTEMPT_KEY, "left_semi"),
        "cells",
    )
    hosts = _sum_stage_mean_deviations(
        stage_host_stats,
        "log_ms",
        tasks="sum(tasks)",
        stages="count(*)",
        diagonal="1 + sum(tasks * (1 - tasks / stage_tasks))",
    )
    hosts = with_sql_columns(
        hosts, residual="excess", effect="0d", direction="0d", image="0d"
    )
    solution = _solve_conjugate_gradient(
        stage_host_stats, materialize(hosts, "hosts"), tolerance, max_iterations
    )
    return solution.select("host", "tasks", "stages", *named(slowdown="exp(effect)"))


def _sum_stage_mean_deviations(
    stage_host_stats: DataFrame, value_col: str, **aggregates: str
) -> DataFrame:
    """Sum the deviation of ``value_col`` from its stage mean over each host's tasks (``excess``)."""
    stage_means = stage_host_stats.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *named(
            stage_tasks="sum(tasks)",
            stage_mean=f"sum(tasks * {value_col}) / sum(tasks)",
        )
    )
    return (
        join_skewed_groups(stage_host_stats, stage_means, STAGE_ATTEMPT_KEY)
        .groupBy("host")
        .agg(*named(excess=f"sum(tasks * ({value_col} - stage_mean))", **aggregates))
    )


def _solve_conjugate_gradient(
    stage_host_stats: DataFrame, hosts: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve A h = b by Jacobi-preconditioned conjugate gradient, with one reduction per iteration.

    The optimal effects sum to 0. Centering the preconditioned residual preserves that constraint,
    which removes the one direction in which the method would otherwise converge slowly.
    """
    previous = None
    for _ in range(max_iterations):
        preconditioned = with_sql_columns(
            hosts.drop("excess"), trial="residual / diagonal"
        )
        joined = join_skewed_groups(
            stage_host_stats, preconditioned.select("host", "trial"), ["host"]
        )
        hosts = materialize(
            preconditioned.join(_sum_stage_mean_deviations(joined, "trial"), "host"),
            "hosts",
        )
        max_residual, trial_mean, rho, curvature = hosts.selectExpr(
            "coalesce(max(abs(residual)), 0)",
            "avg(trial)",
            "sum(residual * trial)",
            "sum(trial * (trial + excess)) - sum(trial) * avg(trial)",
        ).first()
        if max_residual <= tolerance:
            return hosts
        beta = rho / previous[0] if previous else 0.0
        alpha = rho / (curvature - (beta * rho / previous[1] if previous else 0.0))
        previous = (rho, alpha)
        with_direction = with_sql_columns(
            hosts,
            direction=f"trial - {trial_mean!r}d + {beta!r}d * direction",
            image=f"trial + excess - {trial_mean!r}d + {beta!r}d * image",
        )
        hosts = with_sql_columns(
            with_direction,
            effect=f"effect + {alpha!r}d * direction",
            residual=f"residual - {alpha!r}d * image",
        )
    raise RuntimeError(f"host effects did not converge within {max_iterations} passes")
