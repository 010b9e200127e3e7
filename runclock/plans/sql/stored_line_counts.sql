SELECT run_id, status, coalesce(event, '') AS event, count(*) AS lines,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM scan_event_log
WHERE status != 'blank'
GROUP BY ALL
