"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings, so a transformation applied to every column of a wide
table is submitted to Spark as a single projection and runs in generated code.
"""
