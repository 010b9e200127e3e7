SELECT run_id, count(line_no) AS executors
FROM logged_runs LEFT JOIN filter_event_type USING (run_id)
GROUP BY run_id
