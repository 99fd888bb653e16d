"""Column names for helpers that lie beside a table's own columns."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all ``columns``, case aside."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name
