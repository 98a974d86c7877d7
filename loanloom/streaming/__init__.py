"""Structured Streaming jobs that incrementally update a table from a file source.

Each call processes, in micro-batches, the files added since the last call with the same
``output_dir`` and returns the updated table. With ``follow``, it keeps polling for new files until
stopped. No watermarks are used, so late data is never dropped.
"""
