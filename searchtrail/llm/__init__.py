"""Prepare text for language-model training: extract, filter, deduplicate, search, count and pack.

Spark handles partitioning, shuffles and joins; each task processes text with NumPy in slices of
bounded size. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
