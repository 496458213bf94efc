"""Queries and jobs over the landed tables.

Each query is a function ``(spark, root) -> DataFrame`` reading the tables under ``root``; where
DuckDB SQL can state the same result, a SQL constant sits beside it and the tests compare the two.
Jobs add the side effects (snapshots, run log, exports) around the same queries.
"""
