"""NumPy kernels for the corpus operators. Each processes a batch, block or cell whose size is bounded by Spark.

The kernels are pickled by value, so executors need their dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
