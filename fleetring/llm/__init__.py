"""Operators that prepare a text corpus for training language models.

A corpus is a table with an integer ``doc_id`` column and a ``text`` column. Both may contain nulls
and duplicates. Unless documented otherwise, an operator returns every input row, overwrites any
input column that has the same name as a result column, and leaves the other columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
