"""Training corpus preparation: text extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package. Functions that run on executors are
pickled by value, so executors need only numpy, pyarrow and xxhash.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
