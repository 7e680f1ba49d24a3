"""Structured Streaming jobs that read from file sources.

Each job starts and returns a query. Offsets and state are checkpointed under its ``progress`` path, and
every write is idempotent, so a job that is stopped at any point resumes without data loss or duplicates.
"""
