WITH per_job AS (
  SELECT job_id, count(*) AS n_records, count(DISTINCT (start_time, end_time)) AS n_windows
  FROM task_usage GROUP BY job_id
)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, job_id) AS INTEGER) AS rank,
       job_id, n_records, n_windows,
       n_records / (SELECT count(*) FROM task_usage) AS share
FROM per_job
QUALIFY row_number() OVER (ORDER BY n_records DESC, job_id) <= 20
