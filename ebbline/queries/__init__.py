"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries run the library with its default settings on the tables listed in the README. Those that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""
