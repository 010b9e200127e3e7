SELECT run_id, wall_s, net_s, padded_s FROM run_summary WHERE wall_s IS NOT NULL
