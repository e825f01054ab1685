"""Corpus preparation for language model training: filtering, deduplication, scoring and encoding.

Each module implements one DataFrame transformation, and ``queries`` applies them to a directory of tables.
Executor-side code is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
