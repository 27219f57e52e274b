SELECT job_id, task_index, start_time, end_time, end_time - start_time AS duration, source_file
FROM task_usage
WHERE end_time <= start_time
