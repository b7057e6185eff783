"""Make executor-side Python functions independent of how the package is deployed."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors run them even when the
    package is installed only where the job was submitted."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
