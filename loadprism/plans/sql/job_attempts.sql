WITH starts AS (
    SELECT job_id, event_time AS started_at, max(scheduling_class) AS scheduling_class
    FROM job_events WHERE event_type = 'SCHEDULE' GROUP BY ALL
), attempts AS (
    SELECT *,
        row_number() OVER job AS attempt,
        lag(started_at) OVER job AS start_before,
        lead(started_at) OVER job AS next_start
    FROM starts WINDOW job AS (PARTITION BY job_id ORDER BY started_at)
), ends AS (
    SELECT a.job_id, a.attempt, e.event_time, e.event_type
    FROM attempts a JOIN job_events e ON e.job_id = a.job_id AND e.event_time > a.started_at
        AND (a.next_start IS NULL OR e.event_time <= a.next_start)
    WHERE e.event_type IN ('FINISH', 'FAIL', 'EVICT', 'KILL')
    QUALIFY row_number() OVER (
        PARTITION BY a.job_id, a.attempt ORDER BY e.event_time, e.event_type <> 'FINISH', e.event_type
    ) = 1
), queued AS (
    SELECT a.job_id, a.attempt, max(e.event_time) AS since
    FROM attempts a JOIN job_events e ON e.job_id = a.job_id AND e.event_time <= a.started_at
        AND (a.start_before IS NULL OR e.event_time > a.start_before)
    WHERE e.event_type IN ('SUBMIT', 'FINISH', 'FAIL', 'EVICT', 'KILL') GROUP BY ALL
), used AS (
    SELECT a.job_id, a.attempt, count(*) AS n_records,
        sum(CASE WHEN isfinite(u.cpu_mean) AND u.end_time > u.start_time
            THEN u.cpu_mean * (u.end_time - u.start_time) / 1000000 ELSE 0 END) AS cpu_seconds
    FROM attempts a JOIN task_usage u ON u.job_id = a.job_id AND u.start_time >= a.started_at
        AND (a.next_start IS NULL OR u.start_time < a.next_start)
    GROUP BY ALL
)
SELECT job_id, attempt, started_at, scheduling_class, ends.event_time AS ended_at, ends.event_type AS outcome,
    CASE WHEN since <> 0 THEN started_at - since END AS waited,
    coalesce(n_records, 0) AS n_records, coalesce(cpu_seconds, 0.0) AS cpu_seconds
FROM attempts LEFT JOIN ends USING (job_id, attempt) LEFT JOIN queued USING (job_id, attempt)
    LEFT JOIN used USING (job_id, attempt)
