"""Airline operations, revenue and customer-experience analytics on Apache Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``    - reading raw tables and landed files, bronze ingestion, table storage
* ``functions``  - column expressions shared by many jobs (rounding, labels, model JSON)
* ``operators``  - silver cleaning, dashboards, route analytics, CX, search, documents, ML
* ``plans``      - whole jobs that read a folder of source tables and run one report
* ``streaming``  - incremental, restartable versions of the ingestion and enrichment jobs

The functions that run inside Python tasks (file parsing, vector top-k, model calls) are
shipped with each task by value, so executors need PySpark, pandas and NumPy but not this
package installed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
