"""Predefined queries over a folder of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job write
to a scratch folder and leave ``data_dir`` unmodified. The ``*_sql`` modules provide equivalent
DuckDB SQL as an independent reference implementation for tests.
"""
