-- For every algorithm, the buckets that come before and after the unlisted ones.
SELECT algo, only_buckets IS NOT NULL AS closed,
       coalesce(only_buckets,
                coalesce(start_buckets, ['Driver Compute Time', 'Task Start Delay',
                                         'Executor Deserialize Time', 'Scheduler Delay'])
                || coalesce(middle_buckets, [])) AS front,
       coalesce(end_buckets, ['Time Waiting Until Stage End']) AS back
FROM (SELECT algo FROM runs UNION SELECT algo FROM baseline) LEFT JOIN bucket_layouts USING (algo)
