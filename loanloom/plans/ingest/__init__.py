"""Jobs that load files and merge new rows into stored tables."""
