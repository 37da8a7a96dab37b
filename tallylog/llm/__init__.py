"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Operators that add columns overwrite input
columns with the same names and pass all others through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
