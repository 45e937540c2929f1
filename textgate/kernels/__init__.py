"""NumPy kernels that run inside Spark tasks, each on one bounded batch or tile.

Kernels are pickled by value and shipped with the tasks, so executors need NumPy, pandas and PyArrow
but not this package. For that reason, nothing here imports from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
