"""Table schemas, typed readers and the jobs that load, append and merge tables."""
