SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY stage_id, attempt) AS number,
       count(*) OVER (PARTITION BY run_id) AS stages
FROM completed_stages
