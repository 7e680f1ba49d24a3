"""NumPy kernels for iterative computations within a tile.

Spark partitions grids into bounded tiles, exchanges their halos and combines the results. A kernel handles
only the steps that would otherwise need one shuffle per iteration, and processes many tiles per call.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
