"""Predefined queries over a directory of input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame; options are passed as keyword
arguments. Plans that write tables take a ``store`` directory, which defaults to a new one under the
cluster's checkpoint directory. The ``*_sql`` modules provide DuckDB reference queries for the tests.
"""
