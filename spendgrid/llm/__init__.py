"""Operators that prepare text corpora for training language models, on Spark.

Each module holds one operator taking and returning DataFrames; ``jobs`` binds
them to stored tables.  Nothing else in the library imports this subpackage.

Functions that run in Python workers are found there by import.  Where the
workers' path lacks the library, Spark ships this subpackage's code by value.
"""

import os
import sys

from pyspark import cloudpickle

_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if _ROOT not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
