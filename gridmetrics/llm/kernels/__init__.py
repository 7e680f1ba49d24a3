"""NumPy and Arrow kernels that run within a single task and process data in bounded chunks."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors only need their dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
