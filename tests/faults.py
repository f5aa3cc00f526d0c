"""Fault injection helpers that simulate a crash at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from logweir.sources import workspace
from logweir.streaming import runner


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_on_call(owner: type, method: str, call_no: int):
    """Patch a method so that call number ``call_no`` (1-based) raises ``SimulatedCrash`` instead of running."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_no:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield


@contextmanager
def crash_after_writing():
    """Fail each micro-batch after its writes complete but before it is committed to the checkpoint."""

    @contextmanager
    def failing_scope(spark):
        with workspace.scratch_scope(spark):
            yield
        raise SimulatedCrash

    with patch.object(runner, "scratch_scope", failing_scope):
        yield
