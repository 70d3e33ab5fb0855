"""playlens: engagement analytics for fitness-class video plays, on Spark.

The library turns raw play exports, product analytics events, recommendation
logs and member profiles into typed tables and reports. Every operator is a
plain function from DataFrame to DataFrame built from Spark's own expressions,
so Catalyst plans it and the work runs on the executors.

Subpackages:

* ``sources``   declared schemas, table readers, CSV scan, play-export ingest
* ``functions`` column expressions shared by the operators
* ``operators`` cleaning, KPIs, time patterns, content, profiling, monitoring,
  segments, data quality, members, recommendations, approximate and ML jobs
* ``plans``     named reports: (spark, tables_dir) -> DataFrame
* ``streaming`` incremental loads and continuously maintained aggregates
"""

__version__ = "0.1.0"
