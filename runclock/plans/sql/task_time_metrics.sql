WITH RECURSIVE members AS (
    SELECT run_id, task_id, NULL::VARCHAR AS key_path, NULL::VARCHAR AS metric, j AS value,
           []::UBIGINT[] AS place
    FROM ended_tasks JOIN task_table USING (run_id, task_id)
    WHERE NOT failed
    UNION ALL
    SELECT run_id, task_id, concat_ws('/', key_path, member.key), member.key, member.value,
           list_append(place, member.id)
    FROM members, json_each(members.value) AS member
    WHERE json_type(members.value) = 'OBJECT'
)
SELECT run_id, task_id, key_path, metric, TRY_CAST(value AS DOUBLE) AS raw_value
FROM members
WHERE contains(metric, 'Time') AND json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
QUALIFY row_number() OVER (PARTITION BY run_id, task_id, key_path ORDER BY place DESC) = 1
