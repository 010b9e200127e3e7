WITH entrants AS (
    SELECT *, greatest(finish_ms - launch_ms, 0) AS spent_ms, partition_index IS NOT NULL AS racing,
           row_number() OVER (race ORDER BY failed OR killed, finish_ms, task_id) AS place,
           (place = 1 OR NOT racing) AND NOT (failed OR killed) AS wins
    FROM task_table JOIN task_details USING (run_id, task_id)
    WHERE partition_index IS NOT NULL OR speculative
    WINDOW race AS (PARTITION BY run_id, stage_id, attempt, partition_index)
    QUALIFY bool_or(speculative) OVER race
)
SELECT run_id, count(*) FILTER (racing AND place = 1) AS races,
       count(*) FILTER (racing AND wins AND speculative) AS won,
       count(*) FILTER (NOT racing) AS unmatched,
       sum(IF(speculative, spent_ms, 0))::BIGINT AS speculative_ms,
       sum(IF(wins, 0, spent_ms))::BIGINT AS lost_ms
FROM entrants
GROUP BY run_id
