"""Operators that turn a raw text corpus into training data for language models.

Each module implements one Spark job. ``kernels`` contains the NumPy routines that tasks run on
each batch of rows, and ``queries`` applies the jobs to a folder of tables.
"""
