"""cadence: music-catalogue analytics on Spark DataFrames.

Subpackages:
  sources    readers and writers (Parquet tables, positional CSV, LibSVM, text report, snapshot tables)
  functions  column expressions for cleaning text and parsing numbers
  operators  DataFrame -> DataFrame building blocks (cleaning, joins, rankings, graph, segments, model)
  plans      end-to-end jobs over a folder of tables, one function per query
  streaming  Structured Streaming versions of the ingest and aggregate jobs
"""

__version__ = "0.1.0"
