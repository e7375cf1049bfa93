"""Structured Streaming versions of the batch jobs.

Each module has functions that start a query on any streaming DataFrame, and a job that replays a stored table through
them. All provide exactly-once semantics: they can be stopped at any time and restarted on the same folder without
losing or duplicating rows.
"""
