"""Preparing text corpora for language-model training: extraction, filtering, deduplication, mixing and packing.

Every operator takes and returns DataFrames. `jobs` applies each of them to a table in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
