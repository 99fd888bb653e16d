"""Objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` gave for ``key`` in this process, made at the first call.

    Code reaches tasks by value, with module variables of its own, so these do
    not outlast a task. The keys name everything the object depends on.
    """
    # An attribute of a module that every task of the process shares.
    held = sys.__dict__.setdefault("_panelspark_kept", {})
    if key not in held:
        held[key] = make()
    return held[key]
