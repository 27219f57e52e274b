WITH records AS (
    SELECT * EXCLUDE (source_file, ingest_ts), min(ingest_ts) AS loaded_at
    FROM task_usage GROUP BY ALL
), owners AS (
    SELECT job_id, event_time, max(user_name) AS user_name
    FROM job_events WHERE user_name IS NOT NULL GROUP BY ALL
), billed AS (
    SELECT user_name,
        CAST(floor(start_time / 86400000000.0) AS BIGINT) AS day,
        epoch_us(loaded_at) - epoch_us(TIMESTAMP '2026-10-01') <= (day + 2) * 86400000000 AS is_first,
        CASE WHEN isfinite(cpu_mean) AND end_time > start_time
            THEN cpu_mean * (end_time - start_time) / 3600000000 ELSE 0 END AS cpu,
        CASE WHEN isfinite(mem_mean) AND end_time > start_time
            THEN mem_mean * (end_time - start_time) / 3600000000 ELSE 0 END AS mem
    FROM records ASOF LEFT JOIN owners
        ON records.job_id = owners.job_id AND records.start_time >= owners.event_time
)
SELECT day, user_name, count(*) AS n_records, sum(cpu) AS cpu_hours, sum(mem) AS mem_hours,
    sum(CASE WHEN is_first THEN cpu ELSE 0 END) AS first_cpu_hours,
    sum(CASE WHEN is_first THEN mem ELSE 0 END) AS first_mem_hours
FROM billed GROUP BY day, user_name
