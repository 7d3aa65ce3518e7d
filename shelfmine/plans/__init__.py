"""Predefined analyses. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Analyses that also write tables take an ``output_dir``, which defaults to the shared checkpoint directory.
Each ``*_sql`` module holds DuckDB SQL reference queries that the tests compare with the matching module's results.
"""
