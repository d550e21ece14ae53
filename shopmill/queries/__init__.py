"""Queries over an archive directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The archive is never modified. Queries that write data use a scratch lake on shared storage.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
