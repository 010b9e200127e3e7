WITH placed AS (
    SELECT *, dense_rank() OVER (
                  stage ORDER BY list_position(
                      ['PROCESS_LOCAL', 'NODE_LOCAL', 'NO_PREF', 'RACK_LOCAL', 'ANY'], locality
                  ) NULLS LAST, locality) AS distance
    FROM counted_tasks JOIN runs USING (run_id)
    WHERE locality IS NOT NULL AND run_ms > 0
    WINDOW stage AS (PARTITION BY run_id, stage_id, attempt)
    QUALIFY min(locality) OVER stage < max(locality) OVER stage
), compared AS (
    SELECT *, ln(run_ms) - avg(ln(run_ms)) FILTER (distance = 1)
                  OVER (PARTITION BY run_id, stage_id, attempt) AS excess
    FROM placed
)
SELECT algo, locality, count(DISTINCT (run_id, stage_id, attempt)) AS stages, count(*) AS tasks,
       exp(avg(excess)) AS slowdown
FROM compared
GROUP BY algo, locality
