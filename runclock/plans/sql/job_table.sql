SELECT s.run_id, s.job_id, s.time_ms AS submit_ms, e.time_ms AS complete_ms,
       e.time_ms - s.time_ms AS duration_ms, e.result,
       coalesce(list_unique(s.stage_ids), 0)::BIGINT AS listed_stages,
       count(DISTINCT r.stage_id) AS run_stages,
       coalesce(sum(r.duration_ms), 0)::BIGINT AS stage_ms
FROM job_events s
LEFT JOIN job_events e ON e.ended AND e.run_id = s.run_id AND e.job_id = s.job_id
LEFT JOIN job_stages r ON r.run_id = s.run_id AND r.job_id = s.job_id
WHERE NOT s.ended
GROUP BY ALL
