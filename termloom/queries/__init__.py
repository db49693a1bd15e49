"""Predefined queries over a directory of tables, each a function of ``(spark, sf_dir)``.

Queries that can be expressed in SQL have a DuckDB reference query, and the tests compare their
results. Any data a query stores is written to a new directory under ``spark.checkpoint.dir``.
"""
