"""Anomaly detectors, attack classifiers and their evaluation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
