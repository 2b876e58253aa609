"""Prepare a text corpus for language model training: filtering, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Those that score or
flag documents add columns to it, overwriting any of the same name; the others ignore extra columns.
Nothing else in Hailstar depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
