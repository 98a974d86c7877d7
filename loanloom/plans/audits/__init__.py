"""Jobs that run data quality checks on the source tables before downstream processing."""
