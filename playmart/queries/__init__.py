"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables use a new scratch folder under ``spark.checkpoint.dir`` and return the
data read back from it. To store tables permanently, call the ``playmart.plans`` jobs with a path.
"""
