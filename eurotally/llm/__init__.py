"""Corpus preparation operators for language-model training data.

Each module holds one operator that takes and returns DataFrames, plus
``jobs``, which applies them to the stored text tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
