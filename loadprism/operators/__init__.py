"""DataFrame-to-DataFrame operators of the profiling job."""
