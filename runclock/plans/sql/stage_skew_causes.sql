SELECT run_id, stage_id, attempt, count(*) AS tasks, sum(bytes_read)::BIGINT AS total_bytes,
       CASE WHEN avg(bytes_read) > 0 THEN max(bytes_read) / avg(bytes_read) END AS byte_skew,
       CASE WHEN avg(run_ms) > 0 THEN max(run_ms) / avg(run_ms) END AS time_skew,
       CASE WHEN count(DISTINCT bytes_read) > 1 AND count(DISTINCT run_ms) > 1
            THEN corr(bytes_read, run_ms) END AS correlation,
       CASE WHEN sum(run_ms) > 0 THEN coalesce(sum(gc_ms), 0) / sum(run_ms) END AS gc_share
FROM counted_tasks
GROUP BY ALL
