"""Spark analytics for competitive-game ladder and professional results.

Layers, each a set of ``DataFrame -> DataFrame`` functions:

* ``sources``   -- landing files, incremental raw loading, table and JSON sinks
* ``functions`` -- domain column expressions (league and race names, Wilson bounds)
* ``operators`` -- generic relational building blocks (latest-per-key, band joins, ...)
* ``plans``     -- curated tables, analyses, dashboard exports and opponent reports
* ``streaming`` -- Structured Streaming upserts that keep curated tables current
* ``queries``   -- one ``(spark, tables_dir)`` entry point per published query
"""

__version__ = "0.1.0"
