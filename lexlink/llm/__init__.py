"""Operators for preparing language-model training data.

Each module holds one operator as a function on DataFrames, together with
the thin query that applies it to the tables of a folder. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
