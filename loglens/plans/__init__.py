"""Whole jobs over a folder of tables.

Every job is ``job(spark, tables_dir, ...) -> DataFrame``: it reads the tables it
needs from ``tables_dir`` (``<name>.parquet``), runs on Spark, performs any
writes it is responsible for, and returns its result rows. Jobs that write take
an ``out_dir``; by default they use a fresh folder under the session's shared
checkpoint folder.
"""
