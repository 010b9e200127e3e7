WITH lined_up AS (
    SELECT run_id, stage_id, attempt, bucket,
           list({'ns': coalesce(ns, 0), 'id': task_id, 'executor': t.executor_id}
                ORDER BY coalesce(ns, 0), task_id) AS line
    FROM mean_task_per_stage
    JOIN counted_tasks t USING (run_id, stage_id, attempt)
    LEFT JOIN task_buckets USING (run_id, stage_id, attempt, task_id, bucket)
    GROUP BY ALL
)
SELECT run_id, stage_id, attempt, bucket,
       line[1].id AS min_task_id, line[1].ns AS min_ns,
       line[len(line) // 2 + 1].id AS median_task_id, line[len(line) // 2 + 1].ns AS median_ns,
       line[-1].id AS max_task_id, line[-1].ns AS max_ns, line[-1].executor AS max_executor_id
FROM lined_up
