"""Bike-share and taxi trip analytics on Spark.

The package is a set of DataFrame-to-DataFrame jobs, batch and streaming:

* ``sources``   - declared schemas and readers for the raw tables and feeds;
* ``functions`` - column expressions (strict time parsing, year shifts, JSON codecs);
* ``operators`` - reusable relational building blocks (dedupe, top-k, zone lookup, sketches);
* ``plans``     - the jobs themselves, each a function of ``(spark, folder)``;
* ``streaming`` - Structured Streaming versions of the revenue and feed jobs;
* ``sinks``     - message folders and keyed result tables.

Every job pins the session time zone to UTC: all wall-clock columns are
``timestamp_ntz`` and all instants are rendered as UTC wall-clock.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions by value with every Python task (pandas UDFs,
# mapInPandas), so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
