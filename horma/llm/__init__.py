"""Prepare text and embeddings for language model training.

The operators take and return DataFrames; `queries` applies them to a folder of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
