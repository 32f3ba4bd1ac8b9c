"""tallyrank: integer statistics, integer streams and link-graph ranking on Spark.

The library is a set of functions from DataFrames to DataFrames, grouped as

* ``tallyrank.functions`` – column expressions (strict integer parsing,
  Flajolet-Martin bucket and estimate expressions);
* ``tallyrank.sources`` – readers of raw tables and text files, with
  quarantine of malformed input, and text sinks;
* ``tallyrank.operators`` – column statistics, sketches, graph building,
  sparse linear algebra and eigenvector centrality;
* ``tallyrank.streaming`` – Structured Streaming jobs over an integer stream
  with running state kept in the checkpoint folder;
* ``tallyrank.plans`` – whole jobs over a folder of Parquet tables, each a
  function ``(spark, data_dir) -> DataFrame``.

Everything runs as Spark DataFrame plans; nothing is collected to the driver
beyond single-row scalars.
"""

__version__ = "0.1.0"
