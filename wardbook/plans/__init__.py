"""Batch jobs and reports, organised by domain.

In each package, the modules define functions over DataFrames and tables, ``queries`` binds them to a
directory of input tables, and the ``.sql`` files contain the equivalent DuckDB queries.
"""
