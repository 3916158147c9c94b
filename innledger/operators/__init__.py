"""Reusable DataFrame transformations that return exact results even under heavy key skew."""

import sys

from pyspark import cloudpickle

# Pickle this package's Python functions by value, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
