"""Fault injection helpers for testing that a job can be restarted after a crash."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from shoptrail.sources.locations import Location


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_rename(should_stop: Callable[[str], bool]) -> Iterator[None]:
    """Raise SimulatedCrash instead of renaming when `should_stop` is true for the target path."""
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if should_stop(str(target)):
            raise SimulatedCrash(str(target))
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash):
        yield


def crash_after(num_renames: int) -> Callable[[str], bool]:
    """Return a predicate that allows `num_renames` renames, then triggers a crash."""
    rename_counter = count()
    return lambda target: next(rename_counter) >= num_renames
