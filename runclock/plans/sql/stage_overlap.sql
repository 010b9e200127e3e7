WITH spans AS (
    SELECT * FROM completed_stages WHERE duration_ms > 0
), stretches AS (
    SELECT run_id, at_ms, lead(at_ms) OVER so_far AS until_ms, sum(sum(step)) OVER so_far AS running
    FROM (
        SELECT run_id, unnest([submit_ms, complete_ms]) AS at_ms, unnest([1, -1]) AS step FROM spans
    )
    GROUP BY run_id, at_ms
    WINDOW so_far AS (PARTITION BY run_id ORDER BY at_ms)
), covered AS (
    SELECT run_id, sum(until_ms - at_ms)::BIGINT AS covered_ms, max(running)::BIGINT AS peak_stages,
           CASE WHEN end_ms < start_ms THEN 0 ELSE end_ms - start_ms
                - sum(greatest(least(until_ms, end_ms) - greatest(at_ms, start_ms), 0))
           END::BIGINT AS driver_only_ms
    FROM stretches LEFT JOIN app_bounds USING (run_id)
    WHERE running > 0
    GROUP BY run_id, start_ms, end_ms
)
SELECT run_id, count(*) AS stages, sum(duration_ms)::BIGINT AS stage_ms, covered_ms,
       count(*) FILTER (met > 1) AS overlapping_stages, peak_stages, driver_only_ms
FROM (
    SELECT *, (SELECT count(*) FROM spans b WHERE b.run_id = a.run_id
               AND b.submit_ms < a.complete_ms AND a.submit_ms < b.complete_ms) AS met
    FROM spans a
) JOIN covered USING (run_id)
GROUP BY ALL
