"""Operators that prepare text corpora for language-model training.

Functions of this package run inside executor tasks.  They are sent there by
value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
