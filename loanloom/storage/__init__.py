"""Storage for tables, exports and scratch data. Existing data is never overwritten."""
