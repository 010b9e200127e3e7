SELECT run_id, task_id, deserialize_ms / 1e3 AS deserialize_s, run_ms / 1e3 AS run_s,
       serialize_ms / 1e3 AS serialize_s, fetch_wait_ms / 1e3 AS fetch_wait_s,
       shuffle_write_ns / 1e9 AS shuffle_write_s, getting_result_ms / 1e3 AS getting_result_s
FROM task_table
