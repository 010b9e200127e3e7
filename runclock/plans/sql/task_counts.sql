SELECT run_id, stage_id, attempt, count(*) AS tasks FROM counted_tasks GROUP BY ALL
