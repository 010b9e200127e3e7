SELECT run_id, floor(t.finish_ms / 60000)::BIGINT * 60000 AS window_ms, count(*) AS tasks,
       count(*) FILTER (failed) AS failed_tasks,
       count(*) FILTER (epoch_us(collected_at) > (t.finish_ms + 600000) * 1000) AS late_tasks,
       sum(t.finish_ms - t.launch_ms)::BIGINT AS task_ms,
       max(t.finish_ms - t.launch_ms) AS longest_ms
FROM task_table t JOIN ended_tasks USING (run_id, task_id)
GROUP BY ALL
