SELECT run_id, line_no,
       CASE WHEN event IS NOT NULL THEN 'event'
            WHEN trim(coalesce(line, ''), ' ' || chr(9)) = '' THEN 'blank'
            ELSE 'malformed' END AS status,
       event
FROM judged_lines
