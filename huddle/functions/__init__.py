"""Column-level building blocks: exact point arithmetic, recurrences, text, and the few
Python helpers that run inside Arrow-batched tasks."""

from __future__ import annotations

import sys


def ship_by_value(*module_names: str) -> None:
    """Serialise the named modules' functions by value with the tasks that use them, so
    Python workers can run them without the package being installed on executors."""
    from pyspark import cloudpickle

    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
