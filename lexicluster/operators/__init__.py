"""Operators over DataFrames: preparation, vocabulary, features, clustering, reports."""

import sys

from pyspark import cloudpickle

# Tasks get the functions they run together with their code, so executors need only PySpark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
