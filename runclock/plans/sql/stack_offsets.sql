SELECT run_id, bucket, (row_number() OVER stacked)::INTEGER AS position, seconds,
       sum(seconds) OVER stacked - seconds AS bottom_s, bottom_s + seconds AS top_s
FROM runtime_breakdown LEFT JOIN runs USING (run_id) LEFT JOIN bucket_order o USING (algo, bucket)
WHERE algo IS NULL OR o.position IS NOT NULL
WINDOW stacked AS (
    PARTITION BY run_id
    ORDER BY o.position,
             list_position(['Driver Compute Time', 'Task Start Delay', 'Executor Deserialize Time',
                            'Scheduler Delay'], bucket) NULLS LAST,
             bucket = 'Time Waiting Until Stage End', bucket)
