"""Every job and report as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the four tables defined in ``dataset``. Jobs that write use a new scratch
directory and return the output read back from it. Each deterministic query has an equivalent DuckDB
statement, written independently of the Spark code; the tests compare their results.
"""
