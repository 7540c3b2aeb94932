"""Named queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write data run their job in a fresh
scratch workspace, then read back and return the output. The ``*_sql`` modules provide independent DuckDB SQL
reference implementations that the tests compare with the Spark results.
"""
