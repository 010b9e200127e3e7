-- Every entry of every task's accumulables; number is its update if that is a decimal number.
SELECT run_id, task_id, place, IF(json_type(entry, '/Name') = 'VARCHAR',
          entry ->> '/Name', NULL) AS accum_name,
       CASE WHEN regexp_full_match(entry ->> '/Update', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN entry ->> '/Update' END AS number
FROM (
    SELECT run_id, task_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, json_extract(info, '$.Accumulables[*]') AS entries FROM ended_tasks)
)
