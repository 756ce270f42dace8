"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedJobFailure(Exception):
    """Raised to fail a job intentionally during a test."""


@contextmanager
def stop_at_call(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Raise in place of the ``call``-th call to a function; fail the test if it is never reached."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(owner, name, inject_failure)
        yield
