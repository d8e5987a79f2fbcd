"""Make Python code that runs on executors independent of where shoplens is installed.

Functions given to ``applyInPandas`` or ``pandas_udf`` are pickled and sent
to the Python workers. By default a function from an importable module is
pickled by reference, so every worker must be able to import ``shoplens``.
Registering a module for pickling by value ships the code itself; workers then
need only pandas and numpy, which PySpark requires anyway.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
