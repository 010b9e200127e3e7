SELECT run_id, job_id, coalesce(folded, bucket) AS bucket, sum(seconds) AS seconds
FROM (SELECT run_id, job_id, bucket, seconds
      FROM mean_task_per_stage JOIN job_stages USING (run_id, stage_id, attempt)
      UNION ALL
      SELECT run_id, job_id, 'Driver Compute Time', coalesce(duration_ms - stage_ms, 0) / 1e3
      FROM job_table)
LEFT JOIN folded_names USING (bucket)
GROUP BY ALL
