"""Preparing text corpora for language-model training: filtering, deduplication, tokens, archives.

Every operator takes and returns DataFrames, treats a null text as an empty one, and works on
whole texts of any length. Functions that run in Python workers are pickled by value, so the
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
