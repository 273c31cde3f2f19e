"""Predefined queries over a data directory containing one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output files are written to the session's
scratch directory. Each query module has a companion ``<module>_sql`` with the equivalent DuckDB SQL.
"""
