"""Operators that prepare a text corpus for training language models.

Document DataFrames have ``doc_id`` and ``text`` columns. Operators that add columns overwrite
existing columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
