"""What a Python worker remembers from one task to the next.

Spark uses its workers again for other jobs.  So each remembers one thing at a time:
whatever earlier jobs left goes before the next fills the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

_held: dict[Hashable, object] = {}


def remembered[T](key: Hashable, make: Callable[[], T]) -> T:
    """The worker's object named ``key``, made on first use in place of any other."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def forget() -> None:
    """Give up what is remembered, ahead of work that needs the room itself."""
    _held.clear()
