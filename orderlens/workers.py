"""Make Python code that runs inside Spark tasks self-contained.

Functions handed to ``mapInPandas`` (and similar) are pickled and run in
Python workers on the executors.  Modules registered here are pickled by
value, so executors run them without having this package installed; a
deployment that ships the package (``--py-files`` or an installed wheel)
works the same way.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
