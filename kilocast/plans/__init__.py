"""Batch jobs.

Every job takes a SparkSession and a ``source`` (the location of the input tables) and returns a DataFrame.
All other arguments are optional keywords. Jobs that write data take an ``output`` folder, which defaults
to a new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB reference queries for
the corresponding job module; the tests compare their results.
"""
