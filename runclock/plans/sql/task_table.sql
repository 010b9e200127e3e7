SELECT run_id, task_id, stage_id, attempt, executor_id,
       IF(json_type(info, '/Host') = 'VARCHAR',
          info ->> '/Host', NULL) AS host,
       IF(json_type(info, '/Locality') = 'VARCHAR',
          info ->> '/Locality', NULL) AS locality,
       IF(json_type(j, '/Task End Reason/Reason') = 'VARCHAR',
          j ->> '/Task End Reason/Reason', NULL) AS reason,
       coalesce((info -> '/Failed')::VARCHAR = 'true', false) AS failed,
       coalesce((info -> '/Killed')::VARCHAR = 'true', false) AS killed,
       coalesce((info -> '/Speculative')::VARCHAR = 'true', false) AS speculative,
       launch_ms, finish_ms,
       TRY_CAST(metrics ->> '/Executor Deserialize Time' AS BIGINT) AS deserialize_ms,
       TRY_CAST(metrics ->> '/Executor Run Time' AS BIGINT) AS run_ms,
       TRY_CAST(metrics ->> '/Result Serialization Time' AS BIGINT) AS serialize_ms,
       TRY_CAST(metrics ->> '/JVM GC Time' AS BIGINT) AS gc_ms,
       TRY_CAST(metrics ->> '/Shuffle Read Metrics/Fetch Wait Time' AS BIGINT) AS fetch_wait_ms,
       TRY_CAST(metrics ->> '/Shuffle Write Metrics/Shuffle Write Time' AS BIGINT)
           AS shuffle_write_ns,
       finish_ms - nullif(greatest(TRY_CAST(info ->> '/Getting Result Time' AS BIGINT), 0), 0)
           AS getting_result_ms,
       coalesce(TRY_CAST(metrics ->> '/Input Metrics/Bytes Read' AS BIGINT), 0)
       + coalesce(TRY_CAST(metrics ->> '/Shuffle Read Metrics/Remote Bytes Read' AS BIGINT), 0)
       + coalesce(TRY_CAST(metrics ->> '/Shuffle Read Metrics/Local Bytes Read' AS BIGINT), 0)
           AS bytes_read
FROM ended_tasks
