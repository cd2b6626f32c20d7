"""Operators that prepare text for training language models: cleaning,
de-duplication, decontamination, archives, packing and chat formatting.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` binds them
to a data folder. Nothing outside this package imports it."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
