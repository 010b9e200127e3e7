SELECT run_id, max(line_no) AS last_line_no
FROM judged_lines
WHERE event IS NOT NULL
GROUP BY run_id
