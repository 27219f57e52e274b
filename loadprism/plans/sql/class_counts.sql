WITH w AS (
  WITH r AS (
    SELECT job_id, start_time, end_time,
           coalesce(cpu_mean, 0.0) AS cpu_mean, coalesce(cpu_max, 0.0) AS cpu_max,
           coalesce(mem_mean, 0.0) AS mem_mean, coalesce(mem_max, 0.0) AS mem_max,
           coalesce(mem_assigned, 0.0) AS mem_assigned, coalesce(cache_total, 0.0) AS cache_total,
           coalesce(cache_unmapped, 0.0) AS cache_unmapped, coalesce(disk_space_mean, 0.0) AS disk_space_mean,
           coalesce(io_mean, 0.0) AS io_mean, coalesce(io_max, 0.0) AS io_max
    FROM task_usage
  )
  SELECT job_id, start_time, end_time, end_time - start_time AS duration,
         sum(cpu_mean) AS cpu_mean, sum(cpu_max) AS cpu_max, sum(mem_mean) AS mem_mean,
         sum(mem_max) AS mem_max, sum(mem_assigned) AS mem_assigned, sum(cache_total) AS cache_total,
         sum(cache_unmapped) AS cache_unmapped, sum(disk_space_mean) AS disk_space_mean,
         sum(io_mean) AS io_mean, sum(io_max) AS io_max,
         count(*) AS n_records,
         CAST(CASE WHEN count(*) > 1 THEN 2 ELSE 1 END AS INTEGER) AS window_class
  FROM r
  GROUP BY job_id, start_time, end_time
), j AS (
  SELECT job_id, CAST(sum(duration) AS DOUBLE) AS duration,
         sum(cpu_mean) AS cpu_mean,
         sum(cpu_max) AS cpu_max,
         sum(mem_mean) AS mem_mean,
         sum(mem_max) AS mem_max,
         sum(mem_assigned) AS mem_assigned,
         sum(cache_total) AS cache_total,
         sum(cache_unmapped) AS cache_unmapped,
         sum(disk_space_mean) AS disk_space_mean,
         sum(io_mean) AS io_mean,
         sum(io_max) AS io_max,
         CAST(CASE WHEN count(*) > 1 THEN 3 WHEN sum(n_records) > 1 THEN 2 ELSE 1 END AS INTEGER) AS job_class
  FROM w
  GROUP BY job_id
)
SELECT job_class, count(*) AS n_jobs FROM j GROUP BY job_class
