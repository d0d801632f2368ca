"""Corpus preparation for LLM training: filtering, deduplication, mixing and token files.

Text operators take a DataFrame with `doc_id` (integer) and `text`, and ignore its other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
