"""starloom: star-schema loads and reports as Spark DataFrame jobs.

The package turns raw activity logs, song catalogs, event exports, house-sale
files and postcode directories into query-ready fact and dimension tables,
keyed lookup tables and reports.  Every builder is a pure function from
DataFrames to a DataFrame, so Catalyst sees one plan per job and can push
filters and column pruning down to the scans.

Layout
------
``sources``    typed readers for JSON trees, CSV files and Parquet tables
``sinks``      writers and load modes (append, overwrite, period overwrite)
``functions``  column expressions: time parts, text normalisers, decoders, geodesy
``operators``  relational building blocks: keys, dedupe, joins, merges, checks
``plans``      table builders and reports for the music and housing stars
``streaming``  incremental ingestion with Structured Streaming
``jobs``       one callable per named job, taking ``(spark, data_dir)``
"""

__all__ = ["session"]
