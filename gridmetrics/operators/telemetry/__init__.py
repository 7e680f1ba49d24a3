"""Operators for gateway and engine telemetry: requests, replies, timing marks and metrics."""
