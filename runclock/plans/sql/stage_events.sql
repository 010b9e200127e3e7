SELECT run_id, line_no, event = 'SparkListenerStageCompleted' AS completed,
       TRY_CAST(j ->> '/Stage Info/Stage ID' AS BIGINT) AS stage_id,
       coalesce(TRY_CAST(j ->> '/Stage Info/Stage Attempt ID' AS INTEGER), 0) AS attempt,
       IF(json_type(j, '/Stage Info/Stage Name') = 'VARCHAR',
          j ->> '/Stage Info/Stage Name', NULL) AS name,
       TRY_CAST(j ->> '/Stage Info/Submission Time' AS BIGINT) AS submit_ms,
       TRY_CAST(j ->> '/Stage Info/Completion Time' AS BIGINT) AS complete_ms,
       coalesce(json_type(j, '/Stage Info/Failure Reason') = 'VARCHAR', false) AS failed,
       [TRY_CAST(id AS BIGINT) FOR id IN json_extract(j -> '/Stage Info/Parent IDs', '$[*]')
        IF json_type(id) LIKE '%BIGINT'] AS parent_ids,
       TRY_CAST(j ->> '/Stage Info/Number of Tasks' AS BIGINT) AS planned_tasks
FROM judged_lines
WHERE event IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted')
