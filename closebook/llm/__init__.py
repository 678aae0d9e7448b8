"""Operators that prepare a text corpus for training language models.

They take DataFrames with `doc_id` and `text` columns, and treat null text as an empty string.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
