"""Batch jobs, grouped by topic.

A job is a function that takes a SparkSession and a source directory and returns a DataFrame. Jobs
that write tables also take ``output_dir``, which defaults to temporary storage that lasts as long
as the Spark application. A ``.sql`` file next to a job expresses the same result in plain SQL.
"""
