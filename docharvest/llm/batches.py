"""Texts in Python workers: the size of their batches, and what workers keep between tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

from docharvest.operators.partitioning import in_small_batches

__all__ = ["in_small_batches", "kept_in_worker"]

T = TypeVar("T")


def kept_in_worker(key: str, make: Callable[[], T]) -> T:
    """What ``make`` gave when this process first asked for ``key``.

    Spark may send a module anew with each task, so a variable in it would not
    outlast the task; the table of loaded modules does.
    """
    kept = sys.modules.setdefault("docharvest_kept", ModuleType("docharvest_kept"))
    if key not in vars(kept):
        setattr(kept, key, make())
    return getattr(kept, key)
