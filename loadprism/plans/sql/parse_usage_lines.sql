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
