"""Shipping Python code that runs inside tasks.

Functions given to ``applyInPandas`` / ``mapInPandas`` are pickled by
reference, so workers must be able to import this package. Where it is not
installed on the workers (a plain checkout, a notebook), registering the
defining module for pickling by value sends the function's code along.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    """Pickle the functions of module ``name`` by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[name])
