WITH programs AS (
    SELECT job_id, program FROM job_events WHERE program IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, program DESC) = 1
), records AS (
    SELECT DISTINCT * EXCLUDE (source_file, ingest_ts) FROM task_usage WHERE isfinite(cpi) AND cpi > 0
), expected AS (
    SELECT machine_id, program, cpi, avg(cpi) OVER (PARTITION BY program) AS expected_cpi
    FROM records JOIN programs USING (job_id)
)
SELECT machine_id, count(*) AS n_records, count(DISTINCT program) AS n_programs,
    sum(cpi) / sum(expected_cpi) AS slowdown
FROM expected GROUP BY machine_id
