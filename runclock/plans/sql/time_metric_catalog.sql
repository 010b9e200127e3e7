WITH versions AS (
    SELECT run_id, arg_min(j ->> '/Spark Version', line_no) AS version
    FROM judged_lines
    WHERE event = 'SparkListenerLogStart' AND json_type(j, '/Spark Version') = 'VARCHAR'
    GROUP BY run_id
), versioned AS (
    SELECT run_id, task_id, coalesce(version, 'unknown') AS spark_version,
           count(*) OVER (PARTITION BY spark_version) AS all_tasks
    FROM task_table LEFT JOIN versions USING (run_id)
    WHERE NOT failed
)
SELECT spark_version, key_path, count(DISTINCT run_id) AS runs, count(*) AS tasks,
       min(raw_value) AS min_value, max(raw_value) AS max_value,
       count(*) / max(all_tasks) AS coverage
FROM task_time_metrics JOIN versioned USING (run_id, task_id)
GROUP BY ALL
