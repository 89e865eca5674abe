"""rillet: batch ETL on Spark for music-activity and environmental data.

The library turns raw logs, catalogs and environmental sources into checked,
query-ready tables: star schemas, keyed lookup tables, yearly roll-ups and
data-quality reports. Everything is a DataFrame transformation that Catalyst
plans; readers and writers sit at the edges.

Layout:
  functions/  column expressions (time decoding, text cleaning, casts)
  sources/    typed readers for JSON, CSV, Parquet, JDBC and staged text
  sinks/      writers and table loads (overwrite, partitioned, keyed, merges)
  operators/  reusable table operators (cleaning, keys, joins, profiling, checks)
  plans/      the music star schema, keyed play tables and environmental warehouse
  jobs/       runnable jobs and reports over a folder of source tables
  streaming/  the continuously maintained songplays fact
"""

__version__ = "0.1.0"
