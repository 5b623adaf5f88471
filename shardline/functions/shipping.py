"""Make library code that runs inside Python tasks importable there.

Functions that run on executors (the Avro reader, the schema parser used by
settings checks) are pickled by value rather than by module reference, so
executors need no installed copy of this library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
