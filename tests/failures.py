"""Fault injection for simulating a job crash at a chosen step."""

import itertools
from contextlib import AbstractContextManager
from unittest import mock


class Interrupted(Exception):
    pass


def fail_after_calls(
    target: object, attribute: str, after: int = 0
) -> AbstractContextManager:
    """Patch a function to run normally ``after`` times and then raise :class:`Interrupted`."""
    original = getattr(target, attribute)
    call_counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= after:
            raise Interrupted(attribute)
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, wrapper)
