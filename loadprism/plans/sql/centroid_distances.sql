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
), s AS (
  SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(job_id AS VARCHAR)), job_id) - 1 AS INTEGER) AS cluster_id,
         job_id, duration, cpu_mean, cpu_max, mem_mean, mem_max, mem_assigned, cache_total, cache_unmapped, disk_space_mean, io_mean, io_max, job_class
  FROM j
  QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(job_id AS VARCHAR)), job_id) <= 18
)
SELECT j.job_id, s.cluster_id, sqrt((CAST(j.duration AS DOUBLE) - CAST(s.duration AS DOUBLE)) * (CAST(j.duration AS DOUBLE) - CAST(s.duration AS DOUBLE)) + (CAST(j.cpu_mean AS DOUBLE) - CAST(s.cpu_mean AS DOUBLE)) * (CAST(j.cpu_mean AS DOUBLE) - CAST(s.cpu_mean AS DOUBLE)) + (CAST(j.cpu_max AS DOUBLE) - CAST(s.cpu_max AS DOUBLE)) * (CAST(j.cpu_max AS DOUBLE) - CAST(s.cpu_max AS DOUBLE)) + (CAST(j.mem_mean AS DOUBLE) - CAST(s.mem_mean AS DOUBLE)) * (CAST(j.mem_mean AS DOUBLE) - CAST(s.mem_mean AS DOUBLE)) + (CAST(j.mem_max AS DOUBLE) - CAST(s.mem_max AS DOUBLE)) * (CAST(j.mem_max AS DOUBLE) - CAST(s.mem_max AS DOUBLE)) + (CAST(j.mem_assigned AS DOUBLE) - CAST(s.mem_assigned AS DOUBLE)) * (CAST(j.mem_assigned AS DOUBLE) - CAST(s.mem_assigned AS DOUBLE)) + (CAST(j.cache_total AS DOUBLE) - CAST(s.cache_total AS DOUBLE)) * (CAST(j.cache_total AS DOUBLE) - CAST(s.cache_total AS DOUBLE)) + (CAST(j.cache_unmapped AS DOUBLE) - CAST(s.cache_unmapped AS DOUBLE)) * (CAST(j.cache_unmapped AS DOUBLE) - CAST(s.cache_unmapped AS DOUBLE)) + (CAST(j.disk_space_mean AS DOUBLE) - CAST(s.disk_space_mean AS DOUBLE)) * (CAST(j.disk_space_mean AS DOUBLE) - CAST(s.disk_space_mean AS DOUBLE)) + (CAST(j.io_mean AS DOUBLE) - CAST(s.io_mean AS DOUBLE)) * (CAST(j.io_mean AS DOUBLE) - CAST(s.io_mean AS DOUBLE)) + (CAST(j.io_max AS DOUBLE) - CAST(s.io_max AS DOUBLE)) * (CAST(j.io_max AS DOUBLE) - CAST(s.io_max AS DOUBLE)) + (CAST(j.job_class AS DOUBLE) - CAST(s.job_class AS DOUBLE)) * (CAST(j.job_class AS DOUBLE) - CAST(s.job_class AS DOUBLE))) AS distance
FROM j CROSS JOIN s
