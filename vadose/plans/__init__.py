"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries run the operators and jobs with their standard parameters. Any output is written to a new folder under
``spark.checkpoint.dir``; call the job directly to choose the folder. Each query module has a matching ``*_sql``
module with an independent DuckDB SQL reference implementation for the tests.
"""
