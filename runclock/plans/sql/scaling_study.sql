WITH chosen AS (
    SELECT run_id, algo, nodes, dense_rank() OVER (PARTITION BY algo ORDER BY nodes) AS bar
    FROM run_summary
    WHERE nodes IS NOT NULL AND stages > 0 AND wall_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY algo, nodes ORDER BY start_ms DESC, run_id DESC) = 1
), shares AS (
    SELECT run_id, 'mean' AS mode, bucket, seconds FROM sum_buckets
    UNION ALL SELECT run_id, mode, bucket, ns / 1e9 FROM ranked_task_per_stage
    UNION ALL
    SELECT run_id, unnest(['mean', 'min', 'median', 'max']), bucket, seconds FROM driver_seconds
), segments AS (
    SELECT algo, mode, fold AS folded, nodes, IF(fold, coalesce(n.folded, bucket), bucket) AS bucket,
           run_id, bar, sum(seconds) AS seconds
    FROM (SELECT *, unnest([true, false]) AS fold FROM shares)
    JOIN chosen USING (run_id)
    LEFT JOIN folded_names n USING (bucket)
    GROUP BY ALL
), placed AS (
    SELECT algo, mode, folded, nodes, bucket, run_id, bar,
           (dense_rank() OVER (
               PARTITION BY algo, mode, folded
               ORDER BY list_position(front, bucket) NULLS LAST,
                        list_position(back, bucket) NULLS FIRST, bucket))::INTEGER AS position,
           seconds
    FROM segments JOIN bucket_sections USING (algo)
    WHERE NOT closed OR list_position(front, bucket) IS NOT NULL
)
SELECT *, coalesce(sum(seconds) OVER (PARTITION BY run_id, mode, folded ORDER BY position
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bottom_s,
       bottom_s + seconds AS top_s
FROM placed
