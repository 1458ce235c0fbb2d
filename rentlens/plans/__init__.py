"""Predefined queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs also accept an ``output_dir`` for their tables, models and reports, which defaults to a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module reimplements its sibling module's queries
in DuckDB SQL, which the tests use as the reference implementation.
"""
