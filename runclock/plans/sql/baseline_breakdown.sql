SELECT *,
       coalesce(sum(seconds) OVER (PARTITION BY platform, algo, nodes ORDER BY position
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bottom_s,
       bottom_s + seconds AS top_s
FROM (
    SELECT platform, algo, nodes, bucket,
           dense_rank() OVER (PARTITION BY platform, algo ORDER BY nodes) AS bar,
           (dense_rank() OVER (
               PARTITION BY platform, algo
               ORDER BY list_position(front, bucket) NULLS LAST,
                        list_position(back, bucket) NULLS FIRST, bucket))::INTEGER AS position,
           seconds
    FROM usable_baseline JOIN bucket_sections USING (algo)
    WHERE NOT closed OR list_position(front, bucket) IS NOT NULL
)
