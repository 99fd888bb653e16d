"""panelspark: Spark-native operators for panels of yearly economic indicators.

A panel is many time series in one table, keyed by economy and year. The
package cleans landed lines, moves records between flat, normalised and
nested layouts, answers latest / range / history reads for whole request
logs, applies logged batches of creates, patches and deletes, fills and
interpolates gaps, builds lag and moving-average features, profiles
distributions, and fits regression models for every series at once.

Every operator is a function from DataFrames to a DataFrame; the work is
declared with the DataFrame API so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run inside tasks (per-series fits, per-partition QR) are pickled
# with this package's code, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
