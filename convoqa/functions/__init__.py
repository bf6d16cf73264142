"""Builders for row-level and aggregate expressions.

Each builder takes and returns Spark SQL expression strings, so the same definition works in both
DataFrame code and ``CREATE FUNCTION`` bodies. All expressions are evaluated in the JVM.
"""
