SELECT algo, bucket,
       (row_number() OVER (
           PARTITION BY algo
           ORDER BY list_position(front, bucket) NULLS LAST,
                    list_position(back, bucket) NULLS FIRST, bucket))::INTEGER AS position,
       runs
FROM bucket_universe JOIN bucket_sections USING (algo)
WHERE NOT closed OR list_position(front, bucket) IS NOT NULL
