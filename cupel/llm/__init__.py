"""Operators that turn raw documents and web pages into training data for language models.

Unless documented otherwise, operators treat null text as empty, pass other columns through unchanged,
and overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
