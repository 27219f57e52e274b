WITH w AS (
  WITH r AS (
    SELECT job_id, start_time, end_time,
           coalesce(cpu_mean, 0.0) AS cpu_mean, coalesce(cpu_max, 0.0) AS cpu_max,
           coalesce(mem_mean, 0.0) AS mem_mean, coalesce(mem_max, 0.0) AS mem_max,
           coalesce(mem_assigned, 0.0) AS mem_assigned, coalesce(cache_total, 0.0) AS cache_total,
           coalesce(cache_unmapped, 0.0) AS cache_unmapped, coalesce(disk_space_mean, 0.0) AS disk_space_mean,
           coalesce(io_mean, 0.0) AS io_mean, coalesce(io_max, 0.0) AS io_max
    FROM (
  SELECT job_id, start_time, end_time, cpu_mean, cpu_max, mem_mean, mem_max, mem_assigned, cache_total, cache_unmapped, disk_space_mean, io_mean, io_max FROM (
    SELECT CAST(job_id AS VARCHAR) AS job_id, start_time, end_time, end_time - start_time AS duration,
           coalesce(cpu_mean, 0.0) AS cpu_mean, coalesce(cpu_max, 0.0) AS cpu_max,
           coalesce(mem_mean, 0.0) AS mem_mean, coalesce(mem_max, 0.0) AS mem_max,
           coalesce(mem_assigned, 0.0) AS mem_assigned, coalesce(cache_total, 0.0) AS cache_total,
           coalesce(cache_unmapped, 0.0) AS cache_unmapped, coalesce(disk_space_mean, 0.0) AS disk_space_mean,
           coalesce(io_mean, 0.0) AS io_mean, coalesce(io_max, 0.0) AS io_max,
           1 AS record_class
    FROM task_usage
  )
  UNION ALL
  SELECT job_id, start_time, end_time, cpu_mean, cpu_max, mem_mean, mem_max, mem_assigned, cache_total, cache_unmapped, disk_space_mean, io_mean, io_max FROM (
    SELECT file_name, line_no, f[3] AS job_id, CAST(f[1] AS BIGINT) AS start_time, CAST(f[2] AS BIGINT) AS end_time,
           CAST(f[2] AS BIGINT) - CAST(f[1] AS BIGINT) AS duration,
           coalesce(CAST(nullif(f[6], '') AS DOUBLE), 0.0) AS cpu_mean,
           coalesce(CAST(nullif(f[14], '') AS DOUBLE), 0.0) AS cpu_max,
           coalesce(CAST(nullif(f[7], '') AS DOUBLE), 0.0) AS mem_mean,
           coalesce(CAST(nullif(f[11], '') AS DOUBLE), 0.0) AS mem_max,
           coalesce(CAST(nullif(f[8], '') AS DOUBLE), 0.0) AS mem_assigned,
           coalesce(CAST(nullif(f[10], '') AS DOUBLE), 0.0) AS cache_total,
           coalesce(CAST(nullif(f[9], '') AS DOUBLE), 0.0) AS cache_unmapped,
           coalesce(CAST(nullif(f[13], '') AS DOUBLE), 0.0) AS disk_space_mean,
           coalesce(CAST(nullif(f[12], '') AS DOUBLE), 0.0) AS io_mean,
           coalesce(CAST(nullif(f[15], '') AS DOUBLE), 0.0) AS io_max,
           1 AS record_class
    FROM (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM usage_lines WHERE file_name LIKE '%.csv') s
  )
) rec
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
)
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
