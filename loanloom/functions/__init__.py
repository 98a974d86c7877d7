"""Helpers for building column expressions and column names. None of them triggers a Spark job."""
