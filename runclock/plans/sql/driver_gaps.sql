SELECT run_id, gap_index::INTEGER AS gap_index, after_stage_id, to_ms - from_ms AS gap_ms, bucket
FROM gap_spans
