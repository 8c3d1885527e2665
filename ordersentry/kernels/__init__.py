"""NumPy kernels that run on Arrow batches inside Spark tasks.

They import nothing else from the library and are pickled by value with the tasks that call them,
so executors need only numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
