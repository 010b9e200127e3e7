WITH counted AS (
    SELECT run_id, task_id, straggler, 1 / tasks AS share,
           row_number() OVER (PARTITION BY run_id, stage_id, attempt
                              ORDER BY finish_ms, task_id) = tasks AS is_last
    FROM tasks_against_typical
)
SELECT host, count(DISTINCT run_id) AS runs, count(*) AS tasks,
       count(*) FILTER (failed) AS failed_tasks, count(share) AS counted_tasks,
       count(*) FILTER (straggler) AS stragglers, count(*) FILTER (is_last) AS last_finishes,
       coalesce(sum(share), 0) AS expected_last
FROM task_table LEFT JOIN counted USING (run_id, task_id)
WHERE host IS NOT NULL
GROUP BY host
