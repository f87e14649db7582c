"""Column expressions, and the few NumPy routines that tasks run on Arrow batches."""

import sys

from pyspark import cloudpickle

# The routines travel with the task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
