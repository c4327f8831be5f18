"""Operators that turn raw text tables into language-model training data.

Each module holds one operator: plain functions from DataFrames to DataFrames,
plus a ``*_job(spark, root)`` function that reads the tables in a folder, runs
the operator over all of their rows and returns its full result.
"""

import sys

from pyspark import cloudpickle

# The functions that these operators run inside tasks travel with the job, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
