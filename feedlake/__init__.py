"""feedlake: a Spark-native history of bike-share station feeds.

Landed feed documents (discovery, station status and station information JSON)
become two append-only, partitioned Parquet tables plus a per-poll ingest log,
and the stored status table is checked for complete, unique and fresh
collection.  Every step is a DataFrame transformation; the packages are:

* ``feedlake.functions``  column expressions: strict JSON parsing, coercions
* ``feedlake.sources``    readers and writers: landing area, lake, registry
* ``feedlake.operators``  table-to-table steps: discovery, validation,
                          normalisation, admission, integrity, reporting
* ``feedlake.plans``      whole jobs over a folder of tables
* ``feedlake.streaming``  the ingest job as a Structured Streaming query
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
