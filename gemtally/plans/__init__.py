"""Batch loads and reports, one module per subject area.

Functions that take ``(spark, data_dir)`` run on a directory of Parquet tables. The ``*_SQL`` constant of
the same name is the equivalent DuckDB query, and the tests check that their results match.
"""
