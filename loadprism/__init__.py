"""loadprism: profile compute workloads from task resource-usage traces with Spark.

The library turns raw usage records into per-window and per-job totals, labels
each job by the shape of its records, clusters jobs around sampled seed jobs and
summarises every (cluster, class) group.  Every step is a function from
DataFrames to DataFrames so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
