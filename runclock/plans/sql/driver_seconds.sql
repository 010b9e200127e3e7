SELECT run_id, bucket, coalesce(gap_ms, 0) / 1e3 AS seconds FROM label_driver_gaps
UNION ALL
SELECT DISTINCT run_id, 'Driver Compute Time', 0 FROM driver_gaps
