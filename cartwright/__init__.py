"""cartwright: clean messy commerce tables and report on them with Spark.

The library is organised in layers:

* ``functions`` -- Column -> Column building blocks (date parsing, label mapping,
  percent parsing, exact rounding, bands).
* ``operators`` -- DataFrame -> DataFrame operators (deduplication, validation,
  profiling, sketches, statistics).
* ``sources`` -- reading raw tables, publishing views, CSV export and keyed
  table storage with commit marks.
* ``plans`` -- the jobs: each takes ``(spark, tables_dir)`` and returns a
  DataFrame built from the raw tables found in ``tables_dir``.
* ``streaming`` -- Structured Streaming jobs over the order feed.
"""

__version__ = "0.1.0"
