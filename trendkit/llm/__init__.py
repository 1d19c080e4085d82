"""Operators that clean, score, mix and encode text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame (or to written files)
with its parameters as arguments. ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its Python tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
