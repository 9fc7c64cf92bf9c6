"""Turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
the tasks, so executors only need numpy, pandas and pyarrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
