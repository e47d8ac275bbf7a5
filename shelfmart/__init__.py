"""shelfmart: a product-catalogue data mart on Apache Spark.

The library turns raw catalogue exports (tab-separated text or Parquet, every
field a string) into a cleaned, deduplicated and quality-scored silver table,
a star schema with dense surrogate ids, a type-2 product history with a
nutrition fact table, and reports, audits and streaming upkeep jobs over them.

Everything is expressed with DataFrame operations and built-in Spark SQL
functions so that Catalyst can prune, push down and plan the work.
"""

__version__ = "0.1.0"
