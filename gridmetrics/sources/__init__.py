"""Data I/O: explicit input schemas, idempotent sinks and shared scratch storage."""
