"""Operators that prepare text for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks get this subpackage's functions with the job, so executors need no copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
