"""loglens: access-log analytics and anomaly detection on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform`` and run unchanged on a laptop or a large cluster:

* ``functions``  column expressions: log grammars, time formats, keyed random draws
* ``operators``  parsing, wire decoding, profiling, synthesis, features, models, metrics
* ``sources``    readers and writers: tables, text logs, CSV, message topics and folders
* ``plans``      whole jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``
* ``streaming``  Structured Streaming jobs for the message stream
"""

__version__ = "0.1.0"
