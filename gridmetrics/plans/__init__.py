"""Predefined queries that run operators or a job on the standard tables with default parameters.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. If the result can be expressed
in plain SQL, the function is followed by a ``*_SQL`` constant with the equivalent DuckDB query. These
reference queries are intentionally unoptimized, and the tests compare their output with the Spark results.
"""
