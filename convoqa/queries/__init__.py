"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The input directory is never modified. Queries that run a job use a fresh namespace in the
cluster's shared directory, and model responses are replayed from the ``model_replies`` table.

Each ``*_sql`` module defines the expected results of its sibling module's queries in DuckDB SQL.
"""
