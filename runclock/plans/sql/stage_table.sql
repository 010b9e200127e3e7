SELECT s.* EXCLUDE (parent_ids, planned_tasks), p.phase, p.mapped,
       EXISTS (SELECT 1 FROM excluded_stages x
               WHERE x.algo = p.algo AND x.stage_id = s.stage_id) AS excluded
FROM completed_stages s JOIN assign_phase p USING (run_id, stage_id, attempt)
