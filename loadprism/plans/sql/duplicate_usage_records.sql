SELECT job_id, task_index, start_time, end_time, machine_id,
       count(*) AS n_copies, count(DISTINCT source_file) AS n_files
FROM task_usage
GROUP BY start_time, end_time, job_id, task_index, machine_id, cpu_mean, mem_mean, mem_assigned,
         cache_unmapped, cache_total, mem_max, io_mean, disk_space_mean, cpu_max, io_max, cpi, mai,
         sample_portion, agg_type, sampled_cpu
HAVING count(*) >= 2
