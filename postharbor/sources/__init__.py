"""Data sources for raw lines and tables. Task code in this package is pickled by value and sent to executors."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
