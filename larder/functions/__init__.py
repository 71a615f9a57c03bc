"""Expressions for individual cells and measures, using only built-in Spark SQL functions."""
