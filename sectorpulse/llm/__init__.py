"""Operators that prepare a text corpus for language model training.

Unless noted otherwise, each operator reads and returns only its documented columns, so extra input columns cannot
cause name collisions. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
