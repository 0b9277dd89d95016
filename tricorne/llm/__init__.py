"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Each module at this level implements one Spark operator. ``kernels`` contains the routines that tasks run on bounded
batches of rows, and ``queries`` applies the operators to stored tables.

Operators specify their input columns and ignore all others. Output columns overwrite existing columns of the same
name, as in ``withColumn``. Null text is treated as an empty string unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
