"""pollpulse: engagement, retention and segmentation analytics for a social polling app on Spark.

The package turns the app's raw activity, payment and profile tables into dashboard marts
(daily, weekly and monthly active users, cohort retention, daily heart sales), per-user
feature tables, and segmentations of those users with the statistics and models that
explain them. Every job is a DataFrame plan; fitted quantities (quantile edges, scaling
statistics, cluster centres, trees) are computed by distributed aggregates and come back
to the driver only as a handful of numbers.
"""

__version__ = "0.3.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (grouped-map and batch UDFs) are
# shipped by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
