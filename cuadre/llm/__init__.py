"""Operators that prepare a corpus for training language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and each
operator documents how it handles nulls, empty texts, ties and duplicate rows. Models are fitted on
the corpus itself, and the size of any data broadcast to tasks is bounded by a parameter.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
