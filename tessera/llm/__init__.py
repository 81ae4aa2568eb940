"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside tasks are shipped by value, so executors need NumPy and PyArrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
