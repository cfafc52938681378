"""Tallywick: SQL analytics over tables and event streams, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
