"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, beside it, a
job of ``(spark, data_dir)`` that applies it to a whole stored table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
