"""Spark jobs for music recommendation from listening logs.

``sources`` reads and writes tables, ``functions`` contains column expressions, ``operators`` and
``models`` transform DataFrames, and ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy helpers that run inside tasks by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
