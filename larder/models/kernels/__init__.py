"""Numerical kernels that tasks apply to one Arrow batch of vectors.

Spark has no built-in function for multiplying sparse vectors by a matrix, and a join would shuffle
every recipe once per class. These modules import nothing else from the library and are pickled by
value, so executors need only numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
