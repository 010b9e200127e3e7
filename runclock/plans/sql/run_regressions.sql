SELECT run_id, bucket, seconds, (count(*) OVER history)::INTEGER AS earlier_runs,
       median(value) OVER history AS usual_s,
       CASE WHEN usual_s > 0 THEN seconds / usual_s END AS ratio
FROM filled_breakdown
WINDOW history AS (
    PARTITION BY algo, nodes, bucket ORDER BY start_ms, run_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY seconds IS NOT NULL
