"""Helpers that run inside Spark tasks on size-bounded graph partitions.

They depend only on NumPy and Arrow and are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
