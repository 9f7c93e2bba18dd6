"""Predefined queries over a directory of tables, each a function taking `(spark, data_dir)`.

The queries demonstrate every job in the library. See the README for their input tables.
Each module has a matching `_sql` module with equivalent DuckDB SQL, used by the tests.
"""
