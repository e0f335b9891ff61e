"""Structured Streaming jobs.

Each ``start_`` function takes a streaming DataFrame and returns the running query. Checkpoints are stored alongside
the output, so restarting a query with the same locations resumes where it stopped. ``interval`` is the trigger
interval; None processes all available data and then stops.
"""
