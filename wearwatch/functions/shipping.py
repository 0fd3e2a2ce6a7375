"""Making the library's task code available to Python workers.

Python functions that run in Spark tasks (the network kernels) are serialised with the task.
Registering the package for serialisation by value means executors need NumPy and pandas but
not an installed copy of this package. The corpus subpackage is left out: its tasks import it, and
keep things that can't be serialised.
"""

from __future__ import annotations

from importlib import import_module

from pyspark import cloudpickle

_done = False
_BY_VALUE = ("functions", "operators", "plans", "schema", "sources", "streaming")


def ship_package_by_value() -> None:
    global _done
    if not _done:
        for name in _BY_VALUE:
            cloudpickle.register_pickle_by_value(import_module(f"wearwatch.{name}"))
        _done = True
