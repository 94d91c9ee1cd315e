"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite input columns of the same name and leave all other columns unchanged.
Most operators scan their input more than once, so it should be a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
