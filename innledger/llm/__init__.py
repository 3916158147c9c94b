"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. The package's ``README.md`` lists the
operators, and :mod:`innledger.llm.queries` applies each one to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
