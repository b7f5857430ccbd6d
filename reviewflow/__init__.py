"""Predict review ratings from text on Spark, with an LLM fallback for low-confidence rows."""

import sys

from pyspark import cloudpickle

# Pickle by value so the helpers that run in Python workers are serialized with their tasks and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
