"""Skyledger: collect, clean, store and analyse city weather readings with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few helpers that run in Python workers are serialized with each task.
# The package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
