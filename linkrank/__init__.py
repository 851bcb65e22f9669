"""Link-graph analytics on Spark.

The package turns wiki page and link tables (or their SQL dumps and staged
text) into a clean directed graph, ranks the pages with PageRank, weights
the links, searches titles and answers batches of path requests.  Every
operator is a function from DataFrames to DataFrames, so Catalyst plans a
whole job at once and the work scales with the cluster.

Layout:

* ``sources``   readers for tables, SQL dumps, staged text and part files
* ``functions`` column expressions shared by operators (parsing, formats)
* ``operators`` graph cleaning, ranking, paths, search, statistics, views
* ``sinks``     text, TSV, CSV and Parquet writers
* ``streaming`` Structured Streaming jobs over the edit feed and requests
* ``plans``     end-to-end jobs, one function of ``(spark, tables_dir)``
  per published query
"""

__all__ = ["session"]
