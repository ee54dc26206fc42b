"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python workers run functions of this package without it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
