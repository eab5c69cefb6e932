"""weft: text statistics, keyed sorts and joins, and property-graph analytics on Spark.

Every operator takes and returns DataFrames, so Catalyst plans the work and Spark
distributes it.  The sub-packages are:

- ``weft.functions``: Column expressions (tokenisers, key parsers, hashing).
- ``weft.sources``: table readers with declared schemas, text parsers and sinks,
  and the random graph generator.
- ``weft.operators``: text aggregates, orderings, joins, sampling, the property
  graph model and its iterative algorithms.
- ``weft.plans``: ready-made jobs over the raw input tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
- ``weft.streaming``: restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
