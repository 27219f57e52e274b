SELECT CAST(floor(start_time / 300000000) AS BIGINT) * 300000000 AS window_start,
       count(*) AS n_records, count(DISTINCT job_id) AS n_jobs,
       sum(coalesce(cpu_mean, 0.0)) AS cpu_total, sum(coalesce(mem_mean, 0.0)) AS mem_total
FROM task_usage
GROUP BY 1
