"""Operators that prepare text corpora for training language models.

Each module implements one operator as a Spark job. The array routines that run inside the tasks are in
:mod:`gatelens.llm.kernels`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
