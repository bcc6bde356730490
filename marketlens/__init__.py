"""marketlens: labour-market and course-catalogue analytics on Spark.

The package turns saved crawl output (posting shards, employer pages, count
snapshots, HTML pages) into clean tables and analytics.  Every operator is a
plain ``DataFrame -> DataFrame`` function; the ``plans`` modules wire them
into the jobs a data team runs, each taking ``(spark, root)`` where ``root``
is the folder holding the input tables.
"""

__version__ = "0.1.0"
