WITH programs AS (
    SELECT job_id, program FROM job_events WHERE program IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, program DESC) = 1
), tasks AS (
    SELECT job_id, task_index, program, max(mem_max) FILTER (isfinite(mem_max)) AS peak
    FROM task_usage JOIN programs USING (job_id) GROUP BY ALL HAVING peak IS NOT NULL
), ranked AS (
    SELECT program, peak, count(*) OVER (PARTITION BY program) AS n_tasks,
        count(*) OVER (PARTITION BY program ORDER BY peak) AS covered
    FROM tasks
), chosen AS (
    SELECT program, n_tasks, min(peak) AS recommended, n_tasks - min(covered) AS n_over
    FROM ranked WHERE covered * 100 >= n_tasks * 98 GROUP BY program, n_tasks
), reserved AS (
    SELECT program, sum(mem_assigned * (end_time - start_time) / 3600000000) AS reserved_hours,
        sum((end_time - start_time) / 3600000000) AS hours
    FROM tasks JOIN task_usage USING (job_id, task_index)
    WHERE isfinite(mem_assigned) AND end_time > start_time GROUP BY program
)
SELECT program, n_tasks, recommended, n_over, coalesce(reserved_hours, 0.0) AS reserved_hours,
    coalesce(hours * recommended, 0.0) AS recommended_hours
FROM chosen LEFT JOIN reserved USING (program)
