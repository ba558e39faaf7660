"""Demand series, training samples and the models that forecast the next fifteen minutes."""

import sys

from pyspark import cloudpickle

# Pickle the numerical helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
