"""Predefined jobs. Each takes a Spark session and the directory of input tables, and returns a DataFrame.

Jobs that persist data also take ``out``, the output directory. If it is omitted, they write to a
new directory under ``spark.checkpoint.dir``.
"""
