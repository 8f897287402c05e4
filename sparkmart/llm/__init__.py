"""Operators for preparing text corpora at scale: filtering, deduplication, mixing, formatting, sharding.

Each module holds one operator with its own general interface; ``queries``
holds ready-to-run ``(spark, folder)`` jobs over stored tables.
"""

from pyspark import cloudpickle

import sys

# Functions that run inside tasks travel with the job, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
