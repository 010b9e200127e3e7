SELECT t.run_id, t.task_id, a.bucket, count(e.place)::INTEGER AS matches,
       coalesce((TRY_CAST(arg_max_null(e.number, e.place) AS DECIMAL(19, 6)) * 1000000)::BIGINT, 0)
           AS ns
FROM counted_tasks t
JOIN runs r USING (run_id)
JOIN accumulables a USING (algo)
LEFT JOIN accumulable_entries e
       ON e.run_id = t.run_id AND e.task_id = t.task_id AND e.accum_name = a.accum_name
GROUP BY ALL
