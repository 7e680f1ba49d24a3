"""Batch jobs that read from and write to storage paths. Each job documents its rerun behavior."""
