"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id bigint`` and ``text string``, plus any other columns. Unless an operator
documents otherwise, null text is treated as empty, offsets are zero-based, end-exclusive code point positions, and
output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with task closures and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
