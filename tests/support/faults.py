"""Fault injection for crashing a job at a chosen step."""

import itertools
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stopping(owner, name, call=1, after=False):
    """Inject a crash into call number ``call`` of ``owner.name`` and assert that the block fails.

    The crash is raised before the function runs, or once it returns if ``after`` is true.
    """
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, crashing_wrapper)
        yield
