"""Spark jobs for early-warning risk analytics in intensive care."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value so they are serialized with each task. Executors then need
# NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
