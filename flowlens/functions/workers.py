"""Shipping Python code that runs inside Spark's Python workers.

Modules whose functions run in ``applyInPandas`` / ``mapInPandas`` tasks register themselves here, so
that their functions are serialised by value with each task. Executors then need only pandas and
numpy, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    """Serialise the functions of module ``name`` by value when they are sent to Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[name])
