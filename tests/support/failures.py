"""Fault injection helpers for failing a job at a specific point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_after(owner: type, method: str, calls: int):
    """Patch a method to run normally and raise :class:`Crash` after its ``calls``-th call completes."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise Crash
        return result

    with patch.object(owner, method, wrapper):
        yield
