SELECT CASE WHEN week_start IS NULL THEN 'all' WHEN algo IS NULL THEN 'week'
            WHEN bucket IS NULL THEN 'algo' ELSE 'bucket' END AS level,
       week_start, algo, bucket, count(DISTINCT run_id) AS runs,
       sum(seconds * nodes) / 3600 AS node_hours
FROM (
    SELECT *, date_trunc('week', epoch_ms(start_ms))::DATE AS week_start
    FROM runtime_breakdown JOIN run_summary USING (run_id)
    WHERE nodes > 0 AND start_ms IS NOT NULL
)
GROUP BY ROLLUP (week_start, algo, bucket)
HAVING count(*) > 0
