-- Each distinct line, with its JSON and event name if it is an event. DuckDB's parser also takes
-- NaN, Infinity and trailing commas, which are not JSON, so those are looked for outside strings.
WITH parsed AS (
    SELECT run_id, line_no, collected_at, line,
           CASE WHEN json_valid(line) AND NOT regexp_matches(
                    regexp_replace(line, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN line::JSON END AS j
    FROM (SELECT DISTINCT * FROM log_lines)
)
SELECT *, CASE WHEN json_type(j, '/Event') = 'VARCHAR' THEN j ->> '/Event' END AS event
FROM parsed
