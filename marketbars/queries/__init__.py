"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write output use a new
subdirectory of the shared work directory. Each module has a ``_sql`` counterpart with equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
