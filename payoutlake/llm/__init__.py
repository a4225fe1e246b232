"""Corpus preprocessing for language model training: filtering, deduplication, scoring, token files and packing.

Operators take documents with an integer `doc_id` and a `text` column. Those that score or flag documents return one row
per input row and preserve its columns; an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
