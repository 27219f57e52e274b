WITH w AS (
  SELECT DISTINCT job_id, start_time, end_time FROM task_usage WHERE end_time > start_time
), ordered AS (
  SELECT *, max(end_time) OVER (PARTITION BY job_id ORDER BY start_time, end_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM w
)
SELECT job_id, count(*) AS n_windows, sum(end_time - start_time) AS summed_duration,
       sum(greatest(0, end_time - greatest(start_time, coalesce(reach, start_time)))) AS covered_duration,
       max(end_time) - min(start_time) AS span,
       sum(end_time - start_time) - sum(greatest(0, end_time - greatest(start_time, coalesce(reach, start_time)))) AS overlap,
       max(end_time) - min(start_time) - sum(greatest(0, end_time - greatest(start_time, coalesce(reach, start_time)))) AS gap
FROM ordered
GROUP BY job_id
