"""Named queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries are read-only and apply the operators with their default settings. Each module has a
matching ``_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
