WITH judged AS (
    SELECT s.run_id, planned_tasks AS planned,
           greatest(planned_tasks - count(DISTINCT partition_index) FILTER (NOT t.failed)
                    - count(*) FILTER (NOT t.failed AND partition_index IS NULL), 0) AS missing
    FROM completed_stages s
    LEFT JOIN task_table t USING (run_id, stage_id, attempt)
    LEFT JOIN task_details USING (run_id, task_id)
    WHERE NOT s.failed AND planned_tasks >= 0
    GROUP BY s.run_id, s.stage_id, s.attempt, planned_tasks
)
SELECT run_id, count(*) AS stages, count(*) FILTER (missing > 0) AS incomplete_stages,
       sum(planned)::BIGINT AS planned_tasks, sum(missing)::BIGINT AS missing_tasks,
       1 - sum(missing) / nullif(sum(planned), 0) AS logged_share
FROM judged
GROUP BY run_id
