"""Vectorised routines that a task runs on one bounded batch of rows."""
