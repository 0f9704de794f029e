"""Structured Streaming jobs.

A job takes a streaming DataFrame and returns a configured ``DataStreamWriter``. Call ``start()``
on it to run indefinitely, or pass it to :func:`lakeworks.streaming.files.run_available_now` to
process the available data and stop. Each job stores its checkpoint inside its output directory,
so the checkpoint and output can only be moved or deleted together.
"""
