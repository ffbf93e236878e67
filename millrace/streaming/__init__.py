"""Structured Streaming intake jobs.

Each ``start_*`` function takes a streaming DataFrame, output locations and a
checkpoint location, starts the query and returns it.  Restarting with the
same checkpoint resumes exactly where the last run stopped: file sinks and
the batch-keyed writes below never lose or repeat a row.
"""
