"""Built-in jobs over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds the tables in ``reelmart.schemas.INPUT_TABLES`` and is never modified. Jobs
that write data use a new warehouse under ``spark.checkpoint.dir``, which lasts for the lifetime of
the application. For a persistent warehouse, use ``reelmart.streaming`` or the command line instead.

Most modules have a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
