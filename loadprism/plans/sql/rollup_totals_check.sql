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
), rt AS (
  SELECT sum(coalesce(cpu_mean, 0.0)) AS cpu_mean, sum(coalesce(cpu_max, 0.0)) AS cpu_max, sum(coalesce(mem_mean, 0.0)) AS mem_mean, sum(coalesce(mem_max, 0.0)) AS mem_max, sum(coalesce(mem_assigned, 0.0)) AS mem_assigned, sum(coalesce(cache_total, 0.0)) AS cache_total, sum(coalesce(cache_unmapped, 0.0)) AS cache_unmapped, sum(coalesce(disk_space_mean, 0.0)) AS disk_space_mean, sum(coalesce(io_mean, 0.0)) AS io_mean, sum(coalesce(io_max, 0.0)) AS io_max FROM task_usage
), wt AS (
  SELECT sum(cpu_mean) AS cpu_mean, sum(cpu_max) AS cpu_max, sum(mem_mean) AS mem_mean, sum(mem_max) AS mem_max, sum(mem_assigned) AS mem_assigned, sum(cache_total) AS cache_total, sum(cache_unmapped) AS cache_unmapped, sum(disk_space_mean) AS disk_space_mean, sum(io_mean) AS io_mean, sum(io_max) AS io_max FROM w
), jt AS (
  SELECT sum(cpu_mean) AS cpu_mean, sum(cpu_max) AS cpu_max, sum(mem_mean) AS mem_mean, sum(mem_max) AS mem_max, sum(mem_assigned) AS mem_assigned, sum(cache_total) AS cache_total, sum(cache_unmapped) AS cache_unmapped, sum(disk_space_mean) AS disk_space_mean, sum(io_mean) AS io_mean, sum(io_max) AS io_max FROM j
)
SELECT 'cpu_mean' AS metric, rt.cpu_mean AS records_total, wt.cpu_mean AS windows_total, jt.cpu_mean AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'cpu_max' AS metric, rt.cpu_max AS records_total, wt.cpu_max AS windows_total, jt.cpu_max AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'mem_mean' AS metric, rt.mem_mean AS records_total, wt.mem_mean AS windows_total, jt.mem_mean AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'mem_max' AS metric, rt.mem_max AS records_total, wt.mem_max AS windows_total, jt.mem_max AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'mem_assigned' AS metric, rt.mem_assigned AS records_total, wt.mem_assigned AS windows_total, jt.mem_assigned AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'cache_total' AS metric, rt.cache_total AS records_total, wt.cache_total AS windows_total, jt.cache_total AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'cache_unmapped' AS metric, rt.cache_unmapped AS records_total, wt.cache_unmapped AS windows_total, jt.cache_unmapped AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'disk_space_mean' AS metric, rt.disk_space_mean AS records_total, wt.disk_space_mean AS windows_total, jt.disk_space_mean AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'io_mean' AS metric, rt.io_mean AS records_total, wt.io_mean AS windows_total, jt.io_mean AS jobs_total FROM rt, wt, jt
UNION ALL
SELECT 'io_max' AS metric, rt.io_max AS records_total, wt.io_max AS windows_total, jt.io_max AS jobs_total FROM rt, wt, jt
