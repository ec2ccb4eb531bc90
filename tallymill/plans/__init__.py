"""The four workloads, built from the operators.

Each provides jobs that take paths as arguments and a ``queries`` module of predefined reports over a directory of
Parquet tables. For reports that can be expressed in SQL, a ``sql`` module provides DuckDB reference queries for tests.
"""
