"""Table-to-table operators: text, links, ranking, statistics and sketches."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
