SELECT algo, accum_name, count(DISTINCT run_id) AS runs, count(DISTINCT (run_id, task_id)) AS tasks,
       count(*) AS entries, count(value) AS numeric_entries, sum(value) AS total,
       max(value) AS largest, bool_or(a.bucket IS NOT NULL) AS tracked
FROM (
    SELECT *, CASE WHEN isfinite(TRY_CAST(number AS DOUBLE)) THEN number::DOUBLE END AS value
    FROM accumulable_entries
)
JOIN counted_tasks USING (run_id, task_id)
JOIN runs USING (run_id)
LEFT JOIN accumulables a USING (algo, accum_name)
WHERE accum_name IS NOT NULL
GROUP BY ALL
