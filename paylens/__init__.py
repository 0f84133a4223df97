"""paylens: merchant payment and web traffic analytics on Spark DataFrames.

Sub-packages:

* ``functions``  column expressions shared by every job (text cleaning, dates, keys, rounding)
* ``sources``    readers and writers: Parquet tables, headerless text, ORC, JDBC, JSON
* ``operators``  DataFrame-to-DataFrame transforms grouped by subject
* ``plans``      end-to-end batch jobs that read inputs, run operators and write tables
* ``streaming``  Structured Streaming jobs over the payment topic and the visit stream
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
