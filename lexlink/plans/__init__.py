"""End-to-end jobs: each reads its inputs, chains operators and returns or writes a result."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
