"""The star schema in Spark's catalog and the jobs that load it."""
