"""Shipping task-side Python code with the job.

Functions run by ``mapInPandas`` or ``applyInPandasWithState`` are pickled
by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*module_names: str) -> None:
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
