"""Routines that run inside tasks, each on a group of rows whose size is checked or bounded.

Their code travels with the task, so executors need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
