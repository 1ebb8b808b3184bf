"""Making worker-side code available to Python workers.

Modules whose functions run inside tasks (pandas UDFs, ``mapInPandas``) register themselves
here, so their functions are serialised by value and run on executors even when the package
is not installed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
