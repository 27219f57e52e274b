SELECT job_id, CAST(trunc((end_time - start_time) / 1000) AS BIGINT) AS duration,
       coalesce(cpu_mean, 0.0) AS cpu_mean, coalesce(cpu_max, 0.0) AS cpu_max,
       coalesce(mem_mean, 0.0) AS mem_mean, coalesce(mem_max, 0.0) AS mem_max,
       coalesce(mem_assigned, 0.0) AS mem_assigned, coalesce(cache_total, 0.0) AS cache_total,
       coalesce(cache_unmapped, 0.0) AS cache_unmapped, coalesce(disk_space_mean, 0.0) AS disk_space_mean,
       coalesce(io_mean, 0.0) AS io_mean, coalesce(io_max, 0.0) AS io_max,
       1 AS record_class
FROM task_usage
