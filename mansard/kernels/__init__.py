"""The few steps that built-in functions cannot express. Each runs inside a task, on a share of bounded size.

They travel with the tasks, so executors need NumPy, pandas and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
