SELECT run_id, count(gap_ms) AS known_gaps, sum(gap_ms)::BIGINT AS gap_ms
FROM driver_gaps
GROUP BY run_id
