"""Predefined jobs and reports over a directory of tables, each a function of ``(spark, data_dir)``.

``data_dir`` is never modified: all writes go to a working copy in the shared scratch directory.
Each module has a companion ``*_sql`` module with the equivalent queries in plain DuckDB SQL.
"""
