"""Training-data operators: text quality, language, toxicity, near duplicates, mixing, tokens, sharding, search.

Every operator takes a DataFrame and column names and returns a DataFrame. Results hold the
key column and the operator's own columns only, so extra or clashing input columns do no harm.
Words are runs of characters other than blank, tab, newline, vertical tab, form feed and return.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
