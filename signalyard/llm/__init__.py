"""Operators that prepare a text corpus for training language models.

Task code is pickled by value, so executors need the third-party libraries but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
