SELECT s.run_id, s.stage_id, s.attempt, r.algo, s.call_site,
       coalesce(p.bucket, s.call_site) AS phase, p.bucket IS NOT NULL AS mapped,
       p.stage_id AS rule_stage_id
FROM completed_stages s
LEFT JOIN runs r USING (run_id)
LEFT JOIN phase_rules p
       ON p.algo = r.algo AND p.call_site = s.call_site
      AND coalesce(p.stage_id, s.stage_id) = s.stage_id
QUALIFY row_number() OVER (
    PARTITION BY s.run_id, s.stage_id, s.attempt ORDER BY p.stage_id NULLS LAST) = 1
