"""Predefined queries that run the library's jobs on a folder of input tables.

A query is a function of (spark, data_dir) that returns a DataFrame. Queries that need catalog
tables create them in a new namespace under the shared folder, isolated from other queries and from
any real warehouse. The `<QUERY>_SQL` constant after each query is the equivalent DuckDB SQL, used
to verify the result independently.
"""
