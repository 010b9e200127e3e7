SELECT algo, 'unmapped_call_site' AS finding, call_site AS subject, count(DISTINCT run_id) AS runs
FROM stage_table JOIN runs USING (run_id)
WHERE NOT mapped AND NOT excluded
GROUP BY ALL
UNION
SELECT algo, 'label_out_of_range', bucket, count(*)
FROM label_targets
WHERE gap_index NOT BETWEEN 0 AND stages
GROUP BY ALL
UNION
SELECT a.algo, 'label_clash', a.bucket, count(DISTINCT run_id)
FROM label_targets a JOIN label_targets b USING (run_id, gap_index)
WHERE a.bucket != b.bucket AND gap_index BETWEEN 0 AND a.stages
GROUP BY ALL
UNION
SELECT algo, 'unused_rule', call_site || coalesce(':' || stage_id, ''), 0
FROM phase_rules r
WHERE NOT EXISTS (
    SELECT 1 FROM assign_phase p
    WHERE mapped AND p.algo = r.algo AND p.call_site = r.call_site
      AND p.rule_stage_id IS NOT DISTINCT FROM r.stage_id)
UNION
SELECT algo, 'unused_exclusion', stage_id::VARCHAR, 0
FROM excluded_stages ANTI JOIN assign_phase USING (algo, stage_id)
UNION
SELECT algo, 'unseen_accumulable', accum_name, 0
FROM accumulables
WHERE algo NOT IN (SELECT algo FROM task_accumulable JOIN runs USING (run_id) WHERE matches > 0)
