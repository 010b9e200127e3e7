WITH placed AS (
    SELECT t.run_id, t.task_id, t.host, t.launch_ms, t.finish_ms, straggler
    FROM task_table t LEFT JOIN tasks_against_typical USING (run_id, task_id)
    WHERE t.host IS NOT NULL AND t.finish_ms > t.launch_ms
), meetings AS (
    SELECT a.run_id, a.task_id, a.host, b.run_id AS other,
           greatest(a.launch_ms, b.launch_ms) AS from_ms, least(a.finish_ms, b.finish_ms) AS to_ms
    FROM placed a
    JOIN placed b ON a.host = b.host AND a.run_id != b.run_id
                 AND a.launch_ms < b.finish_ms AND b.launch_ms < a.finish_ms
), crowded AS (
    SELECT run_id, task_id, sum(greatest(to_ms - greatest(from_ms, covered_ms), 0)) AS ms
    FROM (
        SELECT *, max(to_ms) OVER (PARTITION BY run_id, task_id ORDER BY from_ms, to_ms
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_ms
        FROM meetings
    )
    GROUP BY ALL
)
SELECT run_id, host, count(*) AS tasks, sum(finish_ms - launch_ms)::BIGINT AS task_ms,
       count(ms) AS crowded_tasks, coalesce(sum(ms), 0)::BIGINT AS crowded_ms,
       (SELECT count(DISTINCT other) FROM meetings m WHERE m.run_id = p.run_id AND m.host = p.host)
           AS other_runs,
       count(*) FILTER (straggler) AS stragglers, count(ms) FILTER (straggler) AS crowded_stragglers
FROM placed p LEFT JOIN crowded USING (run_id, task_id)
GROUP BY run_id, host
