"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, an operator takes documents with an integer ``doc_id`` and a
``text`` column, reads no other column, and treats null text as an empty string. Rows with the
same id are assumed to be duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
