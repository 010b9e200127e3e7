WITH theirs AS (
    SELECT DISTINCT platform, algo, bucket FROM usable_baseline
), ours AS (
    SELECT DISTINCT platform, algo, u.bucket FROM bucket_universe u JOIN theirs USING (algo)
)
SELECT *, 'shared' AS side FROM (FROM ours INTERSECT FROM theirs)
UNION ALL SELECT *, 'spark_only' FROM (FROM ours EXCEPT FROM theirs)
UNION ALL SELECT *, 'baseline_only' FROM (FROM theirs EXCEPT FROM ours)
