SELECT run_id, bucket, count(*) AS gaps, sum(gap_ms)::BIGINT AS gap_ms FROM driver_gaps GROUP BY ALL
