"""Corpus preparation for language model training: filter, deduplicate, redact and tokenize.

No other part of the library imports this package. Its task functions are pickled by value, so
executors need the third-party dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
