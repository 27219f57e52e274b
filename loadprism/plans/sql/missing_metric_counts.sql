SELECT 'cpu_mean' AS metric, count(*) AS n_rows, count(*) - count(cpu_mean) AS n_null, count(*) FILTER (WHERE isnan(cpu_mean)) AS n_nan, (count(*) - count(cpu_mean)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'cpu_max' AS metric, count(*) AS n_rows, count(*) - count(cpu_max) AS n_null, count(*) FILTER (WHERE isnan(cpu_max)) AS n_nan, (count(*) - count(cpu_max)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'mem_mean' AS metric, count(*) AS n_rows, count(*) - count(mem_mean) AS n_null, count(*) FILTER (WHERE isnan(mem_mean)) AS n_nan, (count(*) - count(mem_mean)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'mem_max' AS metric, count(*) AS n_rows, count(*) - count(mem_max) AS n_null, count(*) FILTER (WHERE isnan(mem_max)) AS n_nan, (count(*) - count(mem_max)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'mem_assigned' AS metric, count(*) AS n_rows, count(*) - count(mem_assigned) AS n_null, count(*) FILTER (WHERE isnan(mem_assigned)) AS n_nan, (count(*) - count(mem_assigned)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'cache_total' AS metric, count(*) AS n_rows, count(*) - count(cache_total) AS n_null, count(*) FILTER (WHERE isnan(cache_total)) AS n_nan, (count(*) - count(cache_total)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'cache_unmapped' AS metric, count(*) AS n_rows, count(*) - count(cache_unmapped) AS n_null, count(*) FILTER (WHERE isnan(cache_unmapped)) AS n_nan, (count(*) - count(cache_unmapped)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'disk_space_mean' AS metric, count(*) AS n_rows, count(*) - count(disk_space_mean) AS n_null, count(*) FILTER (WHERE isnan(disk_space_mean)) AS n_nan, (count(*) - count(disk_space_mean)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'io_mean' AS metric, count(*) AS n_rows, count(*) - count(io_mean) AS n_null, count(*) FILTER (WHERE isnan(io_mean)) AS n_nan, (count(*) - count(io_mean)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'io_max' AS metric, count(*) AS n_rows, count(*) - count(io_max) AS n_null, count(*) FILTER (WHERE isnan(io_max)) AS n_nan, (count(*) - count(io_max)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'cpi' AS metric, count(*) AS n_rows, count(*) - count(cpi) AS n_null, count(*) FILTER (WHERE isnan(cpi)) AS n_nan, (count(*) - count(cpi)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'mai' AS metric, count(*) AS n_rows, count(*) - count(mai) AS n_null, count(*) FILTER (WHERE isnan(mai)) AS n_nan, (count(*) - count(mai)) / count(*) AS null_share FROM task_usage
UNION ALL
SELECT 'sampled_cpu' AS metric, count(*) AS n_rows, count(*) - count(sampled_cpu) AS n_null, count(*) FILTER (WHERE isnan(sampled_cpu)) AS n_nan, (count(*) - count(sampled_cpu)) / count(*) AS null_share FROM task_usage
