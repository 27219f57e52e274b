WITH t AS (
  SELECT *, epoch_us(ingest_ts) - (1790812800000000 + greatest(start_time, end_time)) AS late_us
  FROM task_usage
)
SELECT job_id, task_index, start_time, end_time, source_file, ingest_ts,
       CAST(trunc(late_us / 1000000) AS BIGINT) AS lateness_seconds
FROM t
WHERE late_us > 3600000000
