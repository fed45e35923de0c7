"""Operators that prepare text for training language models: cleaning, scoring, formatting, sharding."""

import sys

from pyspark import cloudpickle

# Send this package's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
