"""trendlake: Spark jobs for a daily trending-video feed.

Landed API responses are ingested into a bronze table, typed and
de-duplicated into a snapshot table (one row per video per observation day),
and aggregated into marts; operations data (metrics, file inventories and
job runs) feeds alerts, storage and run-health reports.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside Spark tasks (pandas UDFs, mapInPandas
# writers, streaming state functions) are shipped with their code, so
# executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
