"""claimsmith: health-insurance claims analytics on Apache Spark.

The package ingests claim files landed by hospitals, cleans and validates
them, loads typed claims tables and a star schema, produces payout and
patient reports, encodes and shards claim messages, and keeps running
results over streams of claim lines, pipeline logs and messages.

Every operator is a plain function over Spark ``DataFrame`` or ``Column``
values, so Catalyst plans the work and the same code runs on one laptop or
a large cluster.
"""

import sys

from pyspark import cloudpickle

# Functions shipped to executors (pandas steps, user functions) are pickled
# by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["catalog", "session"]
