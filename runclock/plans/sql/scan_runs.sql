SELECT run_id, algo, nodes, count(DISTINCT line_no) AS lines
FROM log_lines LEFT JOIN runs USING (run_id)
GROUP BY ALL
