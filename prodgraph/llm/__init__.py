"""Operators that prepare text for training language models.

Task code is shipped to executors by value, so the package need not be
installed on them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
