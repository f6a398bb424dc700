"""Batch and streaming jobs over the topics, files and database of an online service."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need tablekit installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
