SELECT run_id, stage_name, count(*) AS iterations,
       first(duration_ms ORDER BY iteration) AS first_ms,
       last(duration_ms ORDER BY iteration) AS last_ms,
       avg(duration_ms) AS mean_ms, regr_slope(duration_ms, iteration) AS slope_ms,
       first(iteration ORDER BY duration_ms DESC, iteration)::INTEGER AS slowest_iteration
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, stage_name ORDER BY stage_id) AS iteration
    FROM completed_stages
    WHERE attempt = 0 AND NOT failed
)
GROUP BY ALL
HAVING iterations >= 3
